"""Batch loads of normalised readings into the day and month serving tables.

A load seeds its serving table from the stored rows, merges the winners of
the submitted readings into it (rewriting only the partitions they touch)
and keeps every rejected reading with its reason in a rejects table.  All
output lives in a fresh run folder under the shared checkpoint folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwhflow.functions.keys import reverse_of_key
from kwhflow.functions.labels import POWER_FLAG
from kwhflow.functions.times import parse_sample_time
from kwhflow.operators import normalise as norm
from kwhflow.operators import serving as srv
from kwhflow.operators.rejects import rejected_readings
from kwhflow.plans.context import Intake
from kwhflow.session import remove_folder, run_folder
from kwhflow.sinks.serving_table import ServingTable

FINAL_COLUMNS = ("period", "row_key", "measure_point_id", "sample_time", "measure_tag",
                 "value1", "unit")


@dataclass
class ServingLoad:
    table: ServingTable
    report: DataFrame
    folder: str
    before: int  # the snapshot that the load began from

    def final(self, flag: str, source: str) -> DataFrame:
        """The whole table, one row per (period, row_key), in contract columns."""
        rows = self.table.read()
        return rows.select(
            *[c for c in FINAL_COLUMNS if c != "value1"],
            F.col("value1").cast("double").alias("value1"),
            F.coalesce(F.col("source") == F.lit(source), F.lit(False)).alias(flag),
        ).select(*FINAL_COLUMNS, flag)

    def written(self) -> DataFrame:
        """Rows written by this load, with their partition."""
        return self.table.read().where(F.col("source").isNotNull())


def load_serving(ctx: Intake, job: str, normalised: DataFrame, rejects: DataFrame | None,
                 source: str = "requests", target: str | None = None) -> ServingLoad:
    """Upsert ``normalised`` into the serving table of the folder ``target``.

    The table is created from ``serving_rows`` if the folder has none; by default the folder is new.
    Each load keeps its report and its rejects in a folder of its own below ``loads``.
    """
    folder = target or run_folder(ctx.spark, job)
    table = ServingTable(ctx.spark, f"{folder}/serving", f"{folder}/landing")
    if not table.exists():
        table.create(ctx.table("serving_rows"))
    before = table.snapshots.at().number
    report = table.upsert(srv.serving_candidates(normalised), source=source)
    load = f"{folder}/loads/{uuid.uuid4().hex[:12]}"
    report.write.parquet(f"{load}/upsert_report")
    if rejects is not None:
        rejects.write.parquet(f"{load}/rejects")
    return ServingLoad(table, report, folder, before)


def store_sums(ctx: Intake, readings: DataFrame, folder: str, **parts: Column) -> tuple[DataFrame, DataFrame]:
    """One channel's readings without their copies, and its mapped power sums, both as stored below ``folder``.

    Both are partitioned by ``parts``. The id map is stored too: Spark then knows its size before it joins.
    """
    def stored(rows: DataFrame, name: str, **parts: Column) -> DataFrame:
        rows = rows.select("*", *(column.alias(part) for part, column in parts.items()))
        rows.write.partitionBy(*parts).parquet(f"{folder}/{name}")
        return ctx.spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    measured = stored(readings.withColumn("measure", norm.measure_of(F.col("flag"))), "readings", **parts)
    power = norm.power_sum(measured.where(F.col("measure") == F.lit("power")))
    return measured, stored(norm.station_lookup(power, stored(ctx.id_map, "id_map")), "power_sums", **parts)


def from_sums(ctx: Intake, channel: str, measured: DataFrame, sums: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The normalised rows of stored readings and power sums, and the readings that no table takes with the first reason."""
    summed = norm.with_handler(POWER_FLAG, norm.MeasureHandler("power", lambda readings, id_map: norm.mapped_rows(sums)))
    rejects = rejected_readings(measured, sums).select(F.lit(channel).alias("channel"), "request_id", "received_at", "seq", "reason")
    return norm.normalise(measured, ctx.id_map, summed), rejects


def settle(ctx: Intake, channel: str, readings: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The normalised rows of one channel's readings, and its readings that no table takes with the first reason.

    Both need the readings without their copies and the mapped power sums. These are stored below ``folder``,
    so that they are worked out once; the caller removes the folder when it is done with both results.
    """
    return from_sums(ctx, channel, *store_sums(ctx, readings, f"{folder}/{channel}"))


def json_load(spark: SparkSession, base: str, job: str, target: str | None = None) -> ServingLoad:
    """Load all JSON requests."""
    ctx, settled = Intake(spark, base), f"{run_folder(spark, job)}/settled"
    normalised, rejects = settle(ctx, "json", ctx.json_readings, settled)
    load = load_serving(ctx, job, normalised, rejects.drop("received_at"), target=target)
    remove_folder(spark, settled)
    return load


def serving_from_requests(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """All JSON requests merged into the day and month tables of ``target``, by default new ones."""
    return json_load(spark, base, "serving_from_requests", target).final("from_requests", "requests")


def _monthly_loads(spark: SparkSession, base: str, job: str, target: str | None) -> Iterator[tuple[str, ServingLoad]]:
    """Load the JSON requests of each month in turn; gives the month and its load.

    Readings and power sums are stored once, by the month of their request; each load then reads its month
    only. They are removed after the last load.
    """
    ctx, inbox = Intake(spark, base), run_folder(spark, job)
    folder = target or f"{inbox}/table"
    month_of = F.trunc(F.col("received_at"), "month")
    months = ctx.requests.where(F.col("channel") == F.lit("json")).select(month_of.alias("load_month")).distinct()
    stored = store_sums(ctx, ctx.json_readings, f"{inbox}/settled", load_month=month_of)
    for month in sorted(r.load_month for r in months.collect()):
        normalised, rejects = from_sums(ctx, "json", *(
            rows.where(F.col("load_month") == F.lit(month)).drop("load_month") for rows in stored))
        yield f"{month:%Y-%m}", load_serving(ctx, job, normalised, rejects.drop("received_at"), target=folder)
    remove_folder(spark, f"{inbox}/settled")


def incremental_serving_load(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load the JSON requests month by month into one lasting table; one row per load.

    Running it again into the same ``target`` changes no stored row.
    """
    done = []
    for month, load in _monthly_loads(spark, base, "incremental_serving_load", target):
        actions = {r.action: r["count"] for r in load.report.groupBy("action").count().collect()}
        done.append((month, actions.get("insert", 0), actions.get("update", 0), load.table.read().count()))
    return spark.createDataFrame(done, "load_month string, inserted long, updated long, table_rows long")


def load_rollback(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load month by month into the new folder ``target``, then take the last load back; one row per key it had written.

    The table returns to its snapshot from before that load in one step. Started again after a stop, the
    job begins in another folder, so nothing half done is left in use.
    """
    last = None
    for _, last in _monthly_loads(spark, base, "load_rollback", target):
        pass
    if last is None:
        return spark.createDataFrame([], "period string, row_key string, action string, removed_value1 double, restored_value1 double")
    last.table.restore(last.before)
    return last.report.select(
        "period", "row_key", F.when(F.col("action") == "insert", "delete").otherwise("restore").alias("action"),
        F.col("new_value1").cast("double").alias("removed_value1"), F.col("old_value1").cast("double").alias("restored_value1"))


def missing_day_report(spark: SparkSession, base: str) -> DataFrame:
    """Runs of days without a reading between days that have one, per station and tag."""
    stored = json_load(spark, base, "missing_day_report").table.read_period("day")
    days = stored.select("measure_point_id", "measure_tag",
                         F.to_date(parse_sample_time(F.col("sample_time"))).alias("day")).where("day is not null").distinct()
    before = F.lag("day").over(Window.partitionBy("measure_point_id", "measure_tag").orderBy("day"))
    return (days.withColumn("before", before).where(F.datediff("day", "before") > 1)
            .select("measure_point_id", "measure_tag", F.date_add("before", 1).alias("first_day"),
                    F.date_sub("day", 1).alias("last_day"), (F.datediff("day", "before") - 1).alias("days")))


def keyed_upsert(spark: SparkSession, base: str) -> DataFrame:
    """What the JSON load's upsert did to each written key."""
    load = json_load(spark, base, "keyed_upsert")
    return load.report.select(
        "period", "row_key", "action",
        F.col("old_value1").cast("double").alias("old_value1"),
        F.col("new_value1").cast("double").alias("new_value1"))


def period_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Written rows per period table and sample-month partition."""
    load = json_load(spark, base, "period_fanout")
    return load.written().groupBy("period", "sample_month").agg(
        F.count(F.lit(1)).alias("rows"))


def latest_reading_per_point(spark: SparkSession, base: str) -> DataFrame:
    """Newest stored reading of each station and tag per period."""
    table = json_load(spark, base, "latest_reading_per_point").final("from_requests", "requests")
    newest = F.min(F.struct(reverse_of_key(F.col("row_key")).alias("reverse"),
                            "row_key", "sample_time", "value1"))
    return table.groupBy("period", "measure_point_id", "measure_tag").agg(
        newest.alias("n")).select(
        "period", "measure_point_id", "measure_tag",
        F.col("n.row_key").alias("row_key"), F.col("n.sample_time").alias("sample_time"),
        F.col("n.value1").alias("value1"))
