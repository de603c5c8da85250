"""Warehouse load rows: 15-minute (sharded) and cumulative day rows.

Both arrive already keyed, in export batches; a later batch re-sends keys
with new values and a few rows repeat whole.  Per key the row with the
greatest (batch_id, line_no) wins.  The sharded family loads only rows whose
shard index the directory lists and whose stored fields are all present;
the plain bulk load keeps nulls (a null field replaces the stored value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwhflow.functions.times import format_sample_time

QUARTER_FIELDS = ("t_row", "measurepointid", "sampletime", "measuretag", "value1", "unit")
CUMULATIVE_FIELDS = ("row", "measurepointid", "sampletime", "measuretag", "value1", "unit")


def first_missing(fields: tuple[str, ...]) -> Column:
    out = None
    for name in fields:
        cond = F.col(name).isNull()
        out = F.when(cond, F.lit(f"missing_{name}")) if out is None else out.when(cond, F.lit(f"missing_{name}"))
    return out.otherwise(F.lit(None).cast("string"))


def directory_keys(directory: DataFrame) -> DataFrame:
    return directory.select("table_index").distinct()


def shard_membership(loads: DataFrame, directory: DataFrame) -> DataFrame:
    """Rows per shard index (null included) and whether the directory lists it."""
    counts = loads.groupBy("table_index").agg(F.count(F.lit(1)).alias("rows"))
    keys = directory_keys(directory).withColumn("in_directory", F.lit(True))
    return counts.join(keys, "table_index", "left").select(
        "table_index", "rows", F.coalesce(F.col("in_directory"), F.lit(False)).alias("in_directory"))


def shard_coverage(loads: DataFrame, directory: DataFrame) -> DataFrame:
    """Per station and shard: rows, whether the shard is known and lists the station."""
    counts = (loads.where(F.col("measurepointid").isNotNull())
              .groupBy("measurepointid", "table_index").agg(F.count(F.lit(1)).alias("rows")))
    entries = directory.select("table_index", "stations")
    return counts.join(entries, "table_index", "left").select(
        "measurepointid", "table_index", "rows",
        F.col("stations").isNotNull().alias("in_directory"),
        F.coalesce(F.array_contains(F.col("stations"), F.col("measurepointid")), F.lit(False))
        .alias("listed"))


def sharded_rows(loads: DataFrame, directory: DataFrame) -> DataFrame:
    """Quarter-hour rows with the reason they are not loaded (null when loaded)."""
    keys = directory_keys(directory).withColumn("known", F.lit(True))
    marked = loads.join(keys, "table_index", "left")
    reason = F.when(F.col("known").isNull(), F.lit("unknown_shard")).otherwise(first_missing(QUARTER_FIELDS))
    return marked.withColumn("reason", reason).drop("known")


def placed_strays(strays: DataFrame, directory: DataFrame) -> DataFrame:
    """Rows of unknown shards with the shard that lists their station, or the reason why they have none.

    ``sent_index`` is the shard that a row came with; ``table_index`` becomes the one it belongs to. Only
    complete rows whose station stands in exactly one shard get one.
    """
    listed = directory.where(F.col("table_index").isNotNull()).select(
        F.explode("stations").alias("measurepointid"), "table_index")
    homes = listed.groupBy("measurepointid").agg(
        F.min("table_index").alias("home"), (F.min("table_index") < F.max("table_index")).alias("several"))
    reason = F.coalesce(first_missing(QUARTER_FIELDS), F.when(F.col("home").isNull(), F.lit("station_in_no_shard"))
                        .when(F.col("several"), F.lit("station_in_several_shards")))
    return (strays.join(homes, "measurepointid", "left").withColumn("reason", reason)
            .withColumn("sent_index", F.col("table_index"))
            .withColumn("table_index", F.when(F.col("reason").isNull(), F.col("home"))).drop("home", "several"))


def formatted_sample_time(rows: DataFrame) -> Column:
    return format_sample_time(F.col("sampletime"))
