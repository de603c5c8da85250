"""Snapshots of a table: which folder holds each slot of its rows, switched in one step.

A table's rows are dealt to *slots*, one folder each. A change writes the new content of the slots
that it touches into folders of its own and then adds one small file, the snapshot, which lists the
folder of every slot. Readers open the folders of the newest snapshot, so they see a change whole or
not at all, and a job that stops at any point leaves the table as it was.

One writer changes a table at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from kwhflow.session import remove_folder

SCHEMA = "buckets INT, folders MAP<STRING, STRING>, number BIGINT"


class Snapshot(NamedTuple):
    """`folders` maps each slot to its folder below the table; `buckets` is the number that keys are dealt to."""

    number: int
    buckets: int
    folders: dict[str, str]


class Snapshots:
    """The snapshots of the table at `path`. Their size is that of the list of slots, not of the rows.

    The newest `keep` stay readable. Older ones, and folders that only they name, are removed if they
    were written through this object; what an earlier run left is never touched.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 3):
        self.spark, self.path, self.keep = spark, path, keep
        self._own: set[str] = set()
        self._outdated: dict[str, int] = {}

    def at(self, number: int | None = None) -> Snapshot | None:
        """The snapshot with that number, by default the newest; None if there is none."""
        try:
            found = self.spark.read.schema(SCHEMA).parquet(f"{self.path}/snapshots")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        if number is not None:
            found = found.where(F.col("number") == number)
        row = found.agg(F.max_by(F.struct("number", "buckets", "folders"), "number").alias("top")).first()["top"]
        return row and Snapshot(row["number"], row["buckets"], row["folders"])

    def publish(self, before: Snapshot | None, buckets: int, folders: dict[str, str], made: set[str]) -> None:
        """Make `folders` the table's content, of which `made` are new; the file written here is the only step that counts."""
        number = before.number + 1 if before else 0
        place = f"snapshots/number={number}"
        row = pa.table({"buckets": pa.array([buckets], pa.int32()),
                        "folders": pa.array([list(folders.items())], pa.map_(pa.string(), pa.string()))})
        (self.spark.createDataFrame(row).coalesce(1).write.mode("append").parquet(f"{self.path}/{place}"))
        self._own |= {place, *made}
        live = set(folders.values())
        if before:
            left = {f"snapshots/number={before.number}", *before.folders.values()} - live
            self._outdated |= dict.fromkeys(left & self._own, number)
        self._outdated = {f: n for f, n in self._outdated.items() if f not in live}
        self._trim(number - self.keep + 1)

    def _trim(self, oldest: int) -> None:
        """Remove own folders that no snapshot from `oldest` on names, and commits of which nothing is left."""
        gone = [folder for folder, number in self._outdated.items() if number <= oldest]
        self._own -= set(gone)
        left = {folder.rpartition("/")[0] for folder in self._own}
        emptied = {folder.rpartition("/")[0] for folder in gone} & self._own - left
        for folder in [*gone, *emptied]:
            remove_folder(self.spark, f"{self.path}/{folder}")
        self._own -= emptied
        self._outdated = {f: n for f, n in self._outdated.items() if n > oldest}
