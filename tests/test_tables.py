"""Keyed tables: crashes at any write, how much an upsert touches, old snapshots and folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from kwhflow.sinks.keyed_table import KeyedTable
from kwhflow.sinks.snapshots import Snapshots
from kwhflow.sources.topic import LEDGER_SCHEMA, stream_topic
from tests.test_laws import write_topic

COLUMNS = "shard string, id int, batch int, value int"


class Stopped(RuntimeError):
    """The job was stopped, as the test planned."""


def stop_at(monkeypatch, write: int, after: bool) -> None:
    """Let the job stop right before or after its n-th write of Parquet."""
    parquet, done = DataFrameWriter.parquet, []

    def write_parquet(self, *args, **kwargs):
        done.append(1)
        if len(done) == write and not after:
            raise Stopped
        parquet(self, *args, **kwargs)
        if len(done) == write:
            raise Stopped

    monkeypatch.setattr(DataFrameWriter, "parquet", write_parquet)


def table(spark, folder, **kwargs):
    return KeyedTable(spark, f"{folder}/table", f"{folder}/landing", keys=["shard", "id"], order=["batch"],
                      partitions=["shard"], **{"buckets": 4} | kwargs)


def by_key(frame):
    found = [tuple(r) for r in frame.collect()]
    assert len({r[:2] for r in found}) == len(found)
    return {r[:2]: r for r in found}


def test_an_upsert_stopped_at_any_write_is_whole_or_absent(spark, tmp_path, monkeypatch):
    first = spark.createDataFrame([("a", i, 1, i) for i in range(20)] + [(None, 1, 1, 1)], COLUMNS)
    second = spark.createDataFrame([("a", 3, 2, 30), ("b/ ", 1, 2, 10), (None, 1, 2, 11), ("a", 4, 0, 40)], COLUMNS)
    merged = by_key(first) | {key: row for key, row in by_key(second).items() if row[2] == 2}
    for write, after in [(1, False), (1, True), (2, False), (2, True), (3, False), (3, True)]:
        folder = tmp_path / f"{write}{after}"
        table(spark, folder).upsert(first)
        with monkeypatch.context() as patch:
            stop_at(patch, write, after)
            with pytest.raises(Stopped):
                table(spark, folder).upsert(second)
        assert by_key(table(spark, folder).read()) == (merged if (write, after) == (3, True) else by_key(first))
        table(spark, folder).upsert(second)
        assert by_key(table(spark, folder).read()) == merged


@pytest.fixture(scope="module")
def topic(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("topic") / "log")
    write_topic(spark, folder, n_files=1)
    return folder


def test_a_correction_of_one_row_reads_and_rewrites_one_slot(spark, tmp_path, monkeypatch):
    stored = table(spark, tmp_path, buckets=8)
    stored.upsert(spark.createDataFrame([(s, i, 1, i) for s in "ab" for i in range(100)], COLUMNS))
    before, opened = stored.snapshots.at().folders, []
    open_folders = KeyedTable._open
    monkeypatch.setattr(KeyedTable, "_open", lambda self, folders: opened.extend(folders) or open_folders(self, folders))
    report = stored.upsert(spark.createDataFrame([("a", 7, 2, 70)], COLUMNS)).collect()
    after = stored.snapshots.at().folders
    assert len(before) == 16 and len(opened) == 1
    assert [before[slot] for slot in before if before[slot] != after[slot]] == opened
    assert [(r.shard, r.id, r.value, r.change) for r in report] == [("a", 7, 70, "update")]


def files_below(folder):
    return sum(len(names) for _, _, names in os.walk(folder))


def test_old_snapshots_stay_readable_for_a_while_and_can_be_restored(spark, tmp_path):
    stored = table(spark, tmp_path, buckets=1)
    sizes = []
    for batch in range(8):
        stored.upsert(spark.createDataFrame([("a", 1, batch, batch)], COLUMNS))
        sizes.append(files_below(tmp_path))
    assert sizes[3:] == sizes[3:4] * 5
    assert [r.value for r in stored.read(5).collect()] == [5]
    with pytest.raises(LookupError):
        stored.read(2)
    stored.restore(6)
    assert [r.value for r in table(spark, tmp_path).read().collect()] == [6]


def test_folders_of_an_earlier_run_are_never_removed(spark, tmp_path):
    table(spark, tmp_path, buckets=1).upsert(spark.createDataFrame([("a", 1, 0, 0)], COLUMNS))
    later = table(spark, tmp_path)
    for batch in range(1, 6):
        later.upsert(spark.createDataFrame([("a", 1, batch, batch)], COLUMNS))
    assert Snapshots(spark, f"{tmp_path}/table").at(0) is not None
    assert [r.value for r in later.read(0).collect()] == [0]
