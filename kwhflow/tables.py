"""Readers for the intake's stored tables.

Every table is one Parquet dataset ``<base>/<name>.parquet``.  Only the
columns a job needs are selected by the callers, so Parquet column pruning
and filter push-down reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "meter_requests",
    "meter_readings",
    "form_posts",
    "workbook_cells",
    "station_map_docs",
    "shard_directory",
    "topic_log",
    "offset_ledger",
    "quarter_hour_loads",
    "cumulative_loads",
    "serving_rows",
    "workbook_files",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))
