"""The day and month serving tables: a keyed table partitioned by period and sample month.

``period = day`` is the day table and ``period = month`` the month table. A row's ``sample_month``
comes from its parsed sample time, which the row key encodes, so one key always lives in one slot.

Each row carries the ``version`` that wrote it (a struct ordered by write order; null for rows loaded
before versioning, which any version replaces) and the ``source`` that wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kwhflow.functions.times import sample_month
from kwhflow.sinks.keyed_table import KeyedTable

TABLE_SCHEMA = (
    "row_key STRING, measure_point_id STRING, sample_time STRING, measure_tag STRING, "
    "value1 DECIMAL(28,6), unit STRING, loaded_at TIMESTAMP, "
    "version STRUCT<t: TIMESTAMP, a: BIGINT, b: BIGINT>, source STRING, "
    "period STRING, sample_month STRING"
)


class ServingTable(KeyedTable):
    """The serving tables at ``path``; ``landing`` holds rows while they are merged."""

    def __init__(self, spark: SparkSession, path: str, landing: str, buckets: int | None = None):
        super().__init__(spark, path, landing, keys=["period", "row_key"], order=["version"],
                         partitions=["period", "sample_month"], buckets=buckets,
                         schema=StructType.fromDDL(TABLE_SCHEMA), report="value1")

    def read_period(self, period: str) -> DataFrame:
        """One period's table (the day table or the month table)."""
        return self.read_partition(period)

    def create(self, stored: DataFrame) -> None:
        """Create the table from rows already stored (``serving_rows`` layout)."""
        super().upsert(stored.select(
            "row_key", "measure_point_id", "sample_time", "measure_tag",
            F.col("value1").cast("decimal(28,6)").alias("value1"), "unit",
            F.col("loaded_at").cast("timestamp").alias("loaded_at"),
            F.lit(None).cast(self.schema["version"].dataType).alias("version"),
            F.lit(None).cast("string").alias("source"),
            "period", sample_month(F.col("sample_time")).alias("sample_month")))

    def upsert(self, candidates: DataFrame, source: str) -> DataFrame:
        """Merge ``candidates`` and return the per-key write report.

        ``candidates`` need ``period, sample_month``, the six stored fields
        and ``version``.  The report lists each written key with its action
        ('insert' or 'update'), the value stored before and the value after.
        An empty batch changes nothing and gives an empty report.
        """
        return self.merge(candidates, source).select(
            "period", "row_key", F.col("change").alias("action"),
            F.col("before").alias("old_value1"), F.col("value1").alias("new_value1"))

    def merge(self, candidates: DataFrame, source: str) -> DataFrame:
        """Like :meth:`upsert`; the report has all columns, so it tells which write each key ended with."""
        return super().upsert(candidates.select(
            "row_key", "measure_point_id", "sample_time", "measure_tag",
            F.col("value1").cast("decimal(28,6)").alias("value1"), "unit",
            F.lit(None).cast("timestamp").alias("loaded_at"), "version",
            F.lit(source).alias("source"), "period", "sample_month"))
