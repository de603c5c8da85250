"""Keyed Parquet tables that take upserts and change in one step.

Rows carry their own ordering columns (an export batch and line, or a version); per key the row with
the greatest order is kept, whether it is stored or new, so a replayed batch changes nothing.

Layout: ``<path>/data/<commit>/slot=<slot>/*.parquet`` holds the rows and ``<path>/snapshots`` says
which folders are the table (see :mod:`kwhflow.sinks.snapshots`). A slot is one combination of
partition values and one hash bucket of the key. An upsert

1. reduces its rows to one per key and lands them,
2. reads only the slots that they touch, by folder, so nothing else is listed or opened,
3. writes the merged slots, one sorted file each, into a folder of this commit, and
4. publishes the new snapshot.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kwhflow.session import remove_folder
from kwhflow.sinks.snapshots import Snapshot, Snapshots

TASKS_PER_PARTITION = 16


def default_buckets(spark: SparkSession, partitioned: bool) -> int:
    """As many buckets as the session deals a whole shuffle to; a partition takes a sixteenth of that."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return -(-tasks // TASKS_PER_PARTITION) if partitioned else tasks


class KeyedTable:
    """A table at ``path``; ``landing`` holds rows while they are merged.

    ``buckets`` counts for a new table only, which keeps its number: choose it so that a bucket of the
    largest partition fits one task (see :func:`default_buckets`). ``report`` names a column whose former value the upsert report gives.
    """

    def __init__(self, spark: SparkSession, path: str, landing: str, keys: Sequence[str],
                 order: Sequence[str], partitions: Sequence[str] = (), buckets: int | None = None,
                 schema: StructType | None = None, report: str | None = None):
        self.spark = spark
        self.path = path
        self.landing = landing
        self.keys = list(keys)
        self.order = list(order)
        self.partitions = list(partitions)
        self.buckets = buckets or default_buckets(spark, bool(partitions))
        self.schema = schema
        self.report = report
        self.snapshots = Snapshots(spark, path)

    def exists(self) -> bool:
        return self.snapshots.at() is not None

    def read(self, number: int | None = None) -> DataFrame:
        """The table as it is now, or as of snapshot ``number``."""
        now = self.snapshots.at(number)
        if now is None:
            raise LookupError(f"no such table or snapshot: {self.path}, {number}")
        return self._open(list(now.folders.values()))

    def read_partition(self, *values: str) -> DataFrame:
        """The rows with these values of the leading partition columns; other slots are not opened."""
        start = "".join(f"{v}." for v in values)
        now = self.snapshots.at()
        rows = self._open([folder for slot, folder in now.folders.items() if slot.startswith(start)])
        for name, value in zip(self.partitions, values):
            rows = rows.where(F.col(name) == F.lit(value))
        return rows

    def _open(self, folders: list[str]) -> DataFrame:
        folders = [f"{self.path}/{folder}" for folder in folders]
        if folders and self.schema is None:
            stored = self.spark.read.parquet(folders[0]).schema
            self.schema = StructType([f for f in stored if f.name not in ("change", "before")])
        if not folders:
            return self.spark.createDataFrame([], self.schema or StructType())
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _slot(self, buckets: int) -> Column:
        """The slot of a row: a folder name. Partitions whose names look alike may share one."""
        values = [F.regexp_replace(F.substring(F.coalesce(F.col(c).cast("string"), F.lit("null")), 1, 60),
                                   "[^A-Za-z0-9-]", "_") for c in self.partitions]
        return F.concat_ws(".", *values, F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("string"))

    def _newest(self) -> Column:
        rest = [c for c in self.schema.names if c not in self.keys and c not in self.order]
        return F.max(F.struct(*self.order, *rest)).alias("top")

    def _columns(self) -> list[Column]:
        return [F.col(c if c in self.keys else f"top.{c}").alias(c) for c in self.schema.names]

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Merge ``rows`` and return the report: each written key with its change.

        The report has the table's columns as they are after the upsert, ``change`` ('insert' or
        'update') and ``before``, the former value of the column that the table reports on. Rows
        with equal order are told apart by their other columns, so the result never depends on
        how they are read. No rows change nothing.
        """
        self.schema = self.schema or StructType([StructField(f.name, f.dataType) for f in rows.schema])
        before = self.snapshots.at() or Snapshot(-1, self.buckets, {})
        commit = uuid.uuid4().hex
        # The hash comes first because numbers sort fast; the texts after it begin alike.
        newest = (rows.select(*self.schema.names)
                  .groupBy(F.xxhash64(*self.keys).alias("hash"), self._slot(before.buckets).alias("slot"), *self.keys)
                  .agg(self._newest()).select("slot", *self._columns()))
        if before.folders:
            landed = f"{self.landing}/{commit}"
            newest.write.parquet(landed)
            slots = self._write(self._merged(self.spark.read.parquet(landed), before), commit)
            remove_folder(self.spark, landed)
        else:
            slots = self._write(newest.select("*", F.lit("insert").alias("change"), self._no_report().alias("before"))
                                .repartition("slot").sortWithinPartitions("slot", *self.keys), commit)
        if slots or before.number < 0:
            new = {slot: f"data/{commit}/slot={slot}" for slot in slots}
            self.snapshots.publish(before if before.number >= 0 else None, before.buckets, before.folders | new,
                                   made={f"data/{commit}", *new.values()})
        return self._changes(commit if slots else None)

    def _no_report(self) -> Column:
        return F.lit(None).cast(self.schema[self.report].dataType if self.report else "string")

    def _merged(self, new: DataFrame, before: Snapshot) -> DataFrame:
        """The whole content of every slot that ``new``, one row per key, has rows for."""
        touched = {r["slot"] for r in new.select("slot").distinct().collect()}
        stored = self._open([folder for slot, folder in before.folders.items() if slot in touched])
        both = new.select("*", F.lit(True).alias("incoming")).unionByName(
            stored.select(self._slot(before.buckets).alias("slot"), *self.schema.names, F.lit(False).alias("incoming")))
        old = F.when(~F.col("incoming"), F.col(self.report)) if self.report else self._no_report()
        # Each side has one row per key by now, so a slot is the unit of work and of the files.
        merged = both.repartition("slot").groupBy("slot", *self.keys).agg(
            self._newest(), F.max("incoming").alias("written"), F.min("incoming").alias("added"),
            F.max(old).alias("before"))
        change = F.when(F.col("written"), F.when(F.col("added"), F.lit("insert")).otherwise(F.lit("update")))
        return merged.select("slot", *self._columns(), change.alias("change"), "before")

    def _write(self, rows: DataFrame, commit: str) -> list[str]:
        """Write slots into the folder of this commit; returns their names."""
        folder = f"{self.path}/data/{commit}"
        rows.write.partitionBy("slot").parquet(folder)
        return [r["slot"] for r in self.spark.read.schema("slot STRING").parquet(folder).distinct().collect()]

    def _changes(self, commit: str | None) -> DataFrame:
        before = self.schema[self.report].dataType if self.report else StringType()
        schema = StructType([*self.schema, StructField("change", StringType()), StructField("before", before)])
        if commit is None:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).parquet(f"{self.path}/data/{commit}")
                .select(*schema.names).where(F.col("change").isNotNull()))

    def restore(self, number: int) -> None:
        """Make the table what it was at snapshot ``number``; the snapshots between stay readable."""
        then, now = self.snapshots.at(number), self.snapshots.at()
        if then is None:
            raise LookupError(f"no snapshot {number}: {self.path}")
        self.snapshots.publish(now, then.buckets, then.folders, made=set())
