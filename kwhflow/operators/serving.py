"""From normalised readings to serving-table rows.

Routing keeps the exact periods 'day' and 'month'.  Each routed row gets its
six stored fields -- ``row_key`` (``id|tag|reverse time``), measure point,
sample time as sent, tag, value as DECIMAL(28,6) and unit -- and is complete
only when all six are present.  Incomplete rows are rejected with the first
missing field.  Among complete rows with one (period, row_key) the last one
written wins: the latest request in arrival order, then the highest seq.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kwhflow.functions.keys import row_key
from kwhflow.functions.labels import is_routed
from kwhflow.functions.numbers import to_stored
from kwhflow.functions.times import sample_month
from kwhflow.functions.units import unit_of

STORED_FIELDS = ("row_key", "measure_point_id", "sample_time", "measure_tag", "value1", "unit")


def routed(normalised: DataFrame) -> DataFrame:
    """Normalised rows whose period is exactly 'day' or 'month'."""
    return normalised.where(is_routed(F.col("period")))


def with_stored_fields(rows: DataFrame, units: dict[str, str] | None = None) -> DataFrame:
    """Add the six stored fields plus ``complete`` and ``first_missing``."""
    out = rows.select(
        "*",
        row_key(F.col("id"), F.col("tag"), F.col("sample_time")).alias("row_key"),
        F.col("id").alias("measure_point_id"),
        F.col("tag").alias("measure_tag"),
        to_stored(F.col("value")).alias("value1"),
        unit_of(F.col("tag"), units).alias("unit"),
    )
    first_missing: Column | None = None
    for name in STORED_FIELDS:
        cond = F.col(name).isNull()
        first_missing = (F.when(cond, F.lit(name)) if first_missing is None
                         else first_missing.when(cond, F.lit(name)))
    first_missing = first_missing.otherwise(F.lit(None).cast("string"))
    return out.withColumn("first_missing", first_missing).withColumn(
        "complete", F.col("first_missing").isNull())


def serving_candidates(normalised: DataFrame, units: dict[str, str] | None = None) -> DataFrame:
    """Complete routed rows, each with its write version.

    The version ``(received_at, request_id, seq)`` orders writes; the
    greatest version of a key is the stored one.
    """
    rows = with_stored_fields(routed(normalised), units).where("complete")
    return rows.select(
        "period",
        sample_month(F.col("sample_time")).alias("sample_month"),
        *STORED_FIELDS,
        F.struct(
            F.col("received_at").alias("t"),
            F.col("request_id").cast("bigint").alias("a"),
            F.col("seq").cast("bigint").alias("b"),
        ).alias("version"),
        "request_id", "seq",
    )


def last_write_wins(candidates: DataFrame) -> DataFrame:
    """One row per (period, row_key): the winning version and candidate count.

    Written as an aggregate (``max`` of the version struct) rather than a
    ranking window, so a key with very many candidates is reduced map-side.
    """
    return candidates.groupBy("period", "row_key").agg(
        F.max("version").alias("version"),
        F.count(F.lit(1)).alias("candidates"),
    )


def batch_preview(routed_rows: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` routed rows of each period in arrival order.

    The rank filter lets Spark plan a group limit on both sides of the
    shuffle, so each task forwards at most ``n`` rows per period.
    """
    w = Window.partitionBy("period").orderBy("received_at", "request_id", "seq")
    return (routed_rows.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .withColumn("rank", F.col("rank").cast("int")))
