"""Jobs over JSON requests: normalisation, its parts, keys, units and reports.

Every job takes ``(spark, base)`` -- ``base`` is the folder holding the
intake's tables -- and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhflow.functions import keys, times, units
from kwhflow.functions.labels import is_routed
from kwhflow.functions.messages import encode_payload, message_key
from kwhflow.operators import normalise as norm
from kwhflow.operators import serving as srv
from kwhflow.operators.rejects import reading_reasons
from kwhflow.plans.context import Intake
from kwhflow.session import run_folder
from kwhflow.sources.requests import distinct_readings

DISPATCH_COLUMNS = ("request_id", "seq", "measure", "period", "id", "tag", "sample_time", "value")


def measure_dispatch(spark: SparkSession, base: str) -> DataFrame:
    """Normalised rows of every JSON request (power summed and mapped, steam as sent)."""
    return Intake(spark, base).normalised().select(*DISPATCH_COLUMNS)


def power_sum(spark: SparkSession, base: str) -> DataFrame:
    """Power readings summed per (request, account, sample-time text)."""
    return Intake(spark, base).power_sums().select(
        "request_id", "seq", "account_id", "sample_time", "tag", "value", "readings")


def steam_passthrough(spark: SparkSession, base: str) -> DataFrame:
    """Steam readings copied unchanged with their request's period."""
    ctx = Intake(spark, base)
    steam = ctx.json_readings.where(norm.measure_of(F.col("flag")) == F.lit("steam"))
    return norm.steam_handler(steam, ctx.id_map).select(
        "request_id", "seq", "period", "id", "tag", "sample_time", "value")


def station_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each power sum's account with its station (null when unmapped)."""
    ctx = Intake(spark, base)
    return norm.station_lookup(ctx.power_sums(), ctx.id_map).select(
        "request_id", "seq", "account_id", "station_id",
        F.col("station_id").isNotNull().alias("mapped"))


def _distinct_readings(ctx: Intake) -> DataFrame:
    return distinct_readings(ctx.table("meter_readings").select(
        "request_id", "seq", "meter_id", "tag", "sample_time"))


def reverse_epoch(spark: SparkSession, base: str) -> DataFrame:
    """Parsed sample time and reverse-time number of every reading."""
    rd = _distinct_readings(Intake(spark, base))
    parsed = times.parse_sample_time(F.col("sample_time"))
    return rd.select("request_id", "seq", "sample_time", parsed.alias("parsed"),
                     times.reverse_of(parsed).alias("reverse"))


def unit_of_tag(spark: SparkSession, base: str) -> DataFrame:
    """Unit of every tag seen, with how many readings carry it."""
    rd = _distinct_readings(Intake(spark, base)).where(F.col("tag").isNotNull())
    return rd.groupBy("tag").agg(F.count(F.lit(1)).alias("readings")).select(
        "tag", units.unit_of(F.col("tag")).alias("unit"), "readings")


def row_key(spark: SparkSession, base: str) -> DataFrame:
    """Serving row key of every reading (null when a part is missing)."""
    rd = _distinct_readings(Intake(spark, base))
    return rd.select("request_id", "seq",
                     keys.row_key(F.col("meter_id"), F.col("tag"), F.col("sample_time")).alias("row_key"))


def period_filter(spark: SparkSession, base: str) -> DataFrame:
    """Normalised rows per period, and whether the period is loaded."""
    rows = Intake(spark, base).normalised()
    return rows.groupBy("period").agg(F.count(F.lit(1)).alias("rows")).select(
        "period", "rows", is_routed(F.col("period")).alias("kept"))


def _stored_fields(ctx: Intake) -> DataFrame:
    return srv.with_stored_fields(srv.routed(ctx.normalised()))


def complete_row_filter(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Routed rows marked complete or with their first missing stored field.

    Incomplete rows are written to the rejects table ``target``, a new folder by default.
    """
    rows = _stored_fields(Intake(spark, base)).select("request_id", "seq", "complete", "first_missing")
    (rows.where(~F.col("complete")).select("request_id", "seq", F.col("first_missing").alias("reason"))
     .write.parquet(target or run_folder(spark, "complete_row_filter")))
    return rows


def serving_projection(spark: SparkSession, base: str) -> DataFrame:
    """Complete routed rows projected to the six stored columns."""
    rows = _stored_fields(Intake(spark, base)).where("complete")
    return rows.select("request_id", "seq", "row_key", "measure_point_id", "sample_time",
                       "measure_tag", F.col("value1").cast("double").alias("value1"), "unit")


def last_write_wins(spark: SparkSession, base: str) -> DataFrame:
    """The winning request and position of each (period, row_key)."""
    cands = srv.serving_candidates(Intake(spark, base).normalised())
    won = srv.last_write_wins(cands)
    return won.select("period", "row_key",
                      F.col("version.a").alias("request_id"),
                      F.col("version.b").cast("int").alias("seq"),
                      "candidates")


def batch_preview(spark: SparkSession, base: str) -> DataFrame:
    """First five routed rows of each period, before the completeness filter."""
    rows = srv.routed(Intake(spark, base).normalised())
    return srv.batch_preview(rows).select(
        "period", "rank", "request_id", "seq", "id", "tag", "sample_time", "value")


def sql_unit_function(spark: SparkSession, base: str) -> DataFrame:
    """Routed rows per (period, unit), with the unit from a named SQL function."""
    ctx = Intake(spark, base)
    name = units.register_unit_function(spark, "unit_of_tag")
    srv.routed(ctx.normalised()).createOrReplaceTempView("routed_readings")
    return spark.sql(
        f"SELECT period, {name}(tag) AS unit, count(*) AS rows "
        "FROM routed_readings GROUP BY period, unit")


def message_encode(spark: SparkSession, base: str) -> DataFrame:
    """Each normalised reading as a keyed type-1 JSON message."""
    rows = Intake(spark, base).normalised()
    return rows.select(
        "request_id", "seq",
        message_key(F.col("id"), F.col("tag")).alias("key"),
        encode_payload(F.col("id"), F.col("tag"), F.col("value"), F.col("sample_time"),
                       F.col("period"), F.col("request_id"), F.col("seq")).alias("payload"),
    )


GAS_FLAG = "gas"


def custom_measure_handler(spark: SparkSession, base: str) -> DataFrame:
    """Normalisation with a further measure: gas readings pass through like steam."""
    handlers = norm.with_handler(GAS_FLAG, norm.MeasureHandler("gas", norm.passthrough("gas")))
    return Intake(spark, base).normalised(handlers).select(*DISPATCH_COLUMNS)


def _mapped_sums(ctx: Intake) -> DataFrame:
    return norm.station_lookup(ctx.power_sums(), ctx.id_map)


def station_collision_report(spark: SparkSession, base: str) -> DataFrame:
    """Power sums of different accounts that land on one station key in a request.

    Lost values are exact; with one beyond the stored type they are added as doubles.
    """
    rows = _mapped_sums(Intake(spark, base)).where(F.col("station_id").isNotNull())
    exact, submitted = F.col("value").try_cast("decimal(28,6)"), F.col("value")
    grouped = rows.groupBy("request_id", "station_id", "tag", "sample_time").agg(
        F.count(F.lit(1)).cast("int").alias("accounts"),
        F.max_by("account_id", "seq").alias("winner_account"),
        F.max_by(submitted, "seq").alias("kept"),
        F.max_by(exact, "seq").alias("kept_exact"),
        F.sum(exact).alias("total"),
        F.sum(F.when(exact.isNull(), submitted)).alias("too_large"),
        F.sum(submitted).alias("all"),
    ).where(F.col("accounts") >= 2)
    return grouped.select(
        "request_id", "station_id", "tag", "sample_time", "accounts", "winner_account",
        "kept",
        F.when(F.col("too_large").isNull(), (F.col("total") - F.col("kept_exact")).cast("double"))
        .otherwise(F.col("all") - F.col("kept")).alias("lost_value")).withColumnRenamed("kept", "kept_value")


def unmapped_account_report(spark: SparkSession, base: str) -> DataFrame:
    """Power accounts the id map does not know, with their volume and time span."""
    rows = _mapped_sums(Intake(spark, base)).where(F.col("station_id").isNull())
    return rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("sums"),
        F.sum("readings").alias("readings"),
        F.count_distinct("request_id").alias("requests"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def reasons(ctx: Intake) -> DataFrame:
    """Every JSON reading with its reject reason (null when it passes)."""
    readings = ctx.json_readings.withColumn("measure", norm.measure_of(F.col("flag")))
    groups = _mapped_sums(ctx)
    return reading_reasons(readings, groups)


def reject_report(spark: SparkSession, base: str) -> DataFrame:
    """One row per JSON reading that is not stored, with the first reason."""
    return reasons(Intake(spark, base)).where(F.col("reason").isNotNull()).select(
        "request_id", "seq", "reason")


def request_load_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per JSON request: readings received, normalised, rejected and stored."""
    ctx = Intake(spark, base)
    reqs = ctx.requests.where(F.col("channel") == F.lit("json")).select("request_id")
    readings = ctx.json_readings.groupBy("request_id").agg(F.count(F.lit(1)).alias("readings"))
    normalised = ctx.normalised().groupBy("request_id").agg(F.count(F.lit(1)).alias("normalised"))
    rejected = (reasons(ctx).where(F.col("reason").isNotNull())
                .groupBy("request_id").agg(F.count(F.lit(1)).alias("rejected")))
    stored = (srv.last_write_wins(srv.serving_candidates(ctx.normalised()))
              .groupBy(F.col("version.a").alias("request_id"))
              .agg(F.count(F.lit(1)).alias("stored")))
    out = reqs
    for part in (readings, normalised, rejected, stored):
        out = out.join(part, "request_id", "left")
    return out.select("request_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("readings", "normalised", "rejected", "stored")])
