"""Jobs loading warehouse exports into the sharded and cumulative tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhflow import tables
from kwhflow.operators import loads as ld
from kwhflow.session import prepare, run_folder
from kwhflow.sinks.keyed_table import KeyedTable

ROW_COLUMNS = ("batch_id", "line_no", "measurepointid", "sampletime", "measuretag", "value1", "unit")


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    prepare(spark)
    return tables.read(spark, base, name)


def shard_semi_join(spark: SparkSession, base: str) -> DataFrame:
    """Rows per shard index and whether the shard directory lists it."""
    return ld.shard_membership(_read(spark, base, "quarter_hour_loads"),
                               _read(spark, base, "shard_directory"))


def shard_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Each station's rows per shard, checked against the directory."""
    return ld.shard_coverage(_read(spark, base, "quarter_hour_loads"),
                             _read(spark, base, "shard_directory"))


def _sharded_load(spark: SparkSession, base: str, folder: str) -> KeyedTable:
    """Load complete rows of listed shards; the others are kept in ``rejects`` with their reason."""
    marked = ld.sharded_rows(_read(spark, base, "quarter_hour_loads"),
                             _read(spark, base, "shard_directory"))
    marked.where(F.col("reason").isNotNull()).write.parquet(f"{folder}/rejects")
    kept = marked.where(F.col("reason").isNull()).select(
        "table_index", "t_row", *ROW_COLUMNS, F.col("table_index").alias("sent_index"))
    table = KeyedTable(spark, f"{folder}/quarter_hour", f"{folder}/landing",
                       keys=["table_index", "t_row"], order=["batch_id", "line_no"],
                       partitions=["table_index"], report="value1")
    table.upsert(kept)
    return table


def sharded_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Complete rows of listed shards into one partition per shard; latest row wins."""
    table = _sharded_load(spark, base, run_folder(spark, "sharded_upsert"))
    return table.read().select("table_index", "t_row", "measurepointid", "sampletime", "measuretag",
                         F.col("value1").cast("double").alias("value1"), "unit")


def shard_repair(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load rows that came without a known shard into the one that lists their station; one row per key that this changed.

    The sharded table is loaded into the new folder ``target`` first. Rows that still have no shard are
    kept in ``unplaced`` there, with their reason.
    """
    folder = target or run_folder(spark, "shard_repair")
    table = _sharded_load(spark, base, folder)
    strays = spark.read.parquet(f"{folder}/rejects").where(F.col("reason") == F.lit("unknown_shard"))
    placed = ld.placed_strays(strays, _read(spark, base, "shard_directory"))
    placed.where(F.col("reason").isNotNull()).drop("table_index").write.parquet(f"{folder}/unplaced")
    report = table.upsert(placed.where(F.col("reason").isNull()))
    # A key whose stored row is newer is in the report too, with that row, which came with its own shard.
    return report.where(~F.col("sent_index").eqNullSafe(F.col("table_index"))).select(
        "table_index", "t_row", "sent_index", F.col("change").alias("action"),
        F.col("before").cast("double").alias("old_value1"), F.col("value1").cast("double").alias("new_value1"))


def bulk_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Keyed rows into one table without a null filter; latest row per key wins."""
    folder = run_folder(spark, "bulk_upsert")
    rows = _read(spark, base, "quarter_hour_loads")
    rows.where(F.col("t_row").isNull()).withColumn("reason", F.lit("missing_t_row")).write.parquet(
        f"{folder}/rejects")
    kept = rows.where(F.col("t_row").isNotNull()).select("t_row", *ROW_COLUMNS)
    table = KeyedTable(spark, f"{folder}/bulk", f"{folder}/landing",
                       keys=["t_row"], order=["batch_id", "line_no"])
    table.upsert(kept)
    return table.read().select("t_row", "measurepointid", "sampletime", "measuretag",
                         F.col("value1").cast("double").alias("value1"), "unit")


def format_sample_time(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative rows' timestamp sample times as text."""
    rows = _read(spark, base, "cumulative_loads").dropDuplicates(["batch_id", "line_no"])
    return rows.select("batch_id", "line_no", ld.formatted_sample_time(rows).alias("sample_time"))


def cumulative_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Complete day rows into the cumulative table, times as text; latest row wins."""
    folder = run_folder(spark, "cumulative_upsert")
    rows = _read(spark, base, "cumulative_loads").withColumn(
        "reason", ld.first_missing(ld.CUMULATIVE_FIELDS))
    rows.where(F.col("reason").isNotNull()).write.parquet(f"{folder}/rejects")
    kept = (rows.where(F.col("reason").isNull()).withColumn("sampletime", ld.formatted_sample_time(rows))
            .select("row", *ROW_COLUMNS))
    table = KeyedTable(spark, f"{folder}/cumulative", f"{folder}/landing",
                       keys=["row"], order=["batch_id", "line_no"])
    table.upsert(kept)
    return table.read().select("row", "measurepointid", "sampletime", "measuretag",
                         F.col("value1").cast("double").alias("value1"), "unit")
