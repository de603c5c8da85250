"""Rows without a shard find theirs, and a compacted topic gives the same tables as the whole one."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from kwhflow import tables
from kwhflow.operators.loads import placed_strays
from kwhflow.plans import load_jobs, topic_jobs
from kwhflow.sinks.keyed_table import KeyedTable
from kwhflow.sources.topic import READING_TOPIC, read_topic


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_only_complete_rows_of_one_listed_station_find_a_shard(spark):
    directory = spark.createDataFrame([("1", ["A", "B", "B"]), ("2", ["B", "C"]), ("3", []), (None, ["D"]), ("1", ["A"])],
                                      "table_index string, stations array<string>")
    strays = spark.createDataFrame(
        [("a", "A", "7", Decimal(1)), ("b", "B", None, Decimal(1)), ("c", "C", None, None), ("d", "D", "7", Decimal(1)),
         ("e", "a", "7", Decimal(1)), ("f", "C", None, Decimal(1)), ("g", None, "7", Decimal(1))],
        "t_row string, measurepointid string, table_index string, value1 decimal(28,6)").select(
            "*", *(F.lit("x").alias(c) for c in ("sampletime", "measuretag", "unit")))
    found = placed_strays(strays, directory).select("t_row", "table_index", "sent_index", "reason")
    assert rows(found) == [
        ("a", "1", "7", None), ("b", None, None, "station_in_several_shards"), ("c", None, None, "missing_value1"),
        ("d", None, "7", "station_in_no_shard"), ("e", None, "7", "station_in_no_shard"), ("f", "2", None, None),
        ("g", None, "7", "missing_measurepointid")]


def test_the_table_before_with_the_repaired_rows_is_the_table_after(spark, sf0001, tmp_path):
    report = load_jobs.shard_repair(spark, sf0001, str(tmp_path)).cache()
    table = KeyedTable(spark, f"{tmp_path}/quarter_hour", f"{tmp_path}/landing", keys=["table_index", "t_row"],
                       order=["batch_id", "line_no"], partitions=["table_index"])
    keys = ["table_index", "t_row"]
    before = load_jobs.sharded_upsert(spark, sf0001).select(*keys, "value1")
    after = table.read().select(*keys, F.col("value1").cast("double").alias("value1"))
    repaired = before.join(report, keys, "left_anti").unionByName(report.select(*keys, F.col("new_value1").alias("value1")))
    assert rows(repaired) == rows(after)
    updated = report.where("action = 'update'").select(*keys, F.col("old_value1").alias("value1"))
    assert rows(updated) == rows(before.join(report, keys, "left_semi"))
    assert report.count() > 0


def test_a_compacted_topic_gives_the_same_tables(spark, sf0001, tmp_path):
    kept = topic_jobs.topic_compaction(spark, sf0001, f"{tmp_path}/compacted").cache()
    base = f"{tmp_path}/base"
    log = spark.read.parquet(topic_jobs.current_log(spark, f"{tmp_path}/compacted"))
    log.drop("reason").write.parquet(tables.table_path(base, "topic_log"))
    for name in ("offset_ledger", "serving_rows"):
        tables.read(spark, sf0001, name).write.parquet(tables.table_path(base, name))

    assert rows(topic_jobs.serving_rebuild_from_topic(spark, base)) == rows(
        topic_jobs.serving_rebuild_from_topic(spark, sf0001))
    assert rows(topic_jobs.stream_resume(spark, base)) == rows(topic_jobs.stream_resume(spark, sf0001))
    assert rows(topic_jobs.topic_compaction(spark, base)) == rows(kept)

    old, new = (read_topic(spark, tables.table_path(b, "topic_log"), topic=None) for b in (sf0001, base))
    others = F.col("topic") != READING_TOPIC
    assert rows(new.where(others)) == rows(old.where(others))
    assert new.exceptAll(old).isEmpty() and new.count() < old.count()
    assert {r.reason for r in kept.select("reason").distinct().collect()} == {"latest", "unread"}
