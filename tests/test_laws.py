"""Laws of the writers: idempotent upserts, batch-independent streams, contiguous offsets."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import functions as F

from kwhflow.session import prepare, shared_root
from kwhflow.sinks.serving_table import ServingTable
from kwhflow.sinks.topic_folder import publish_folder
from kwhflow.sources.topic import TOPIC_SCHEMA, stream_topic


def fresh(spark, name):
    return os.path.join(shared_root(spark), "tests", f"{name}-{uuid.uuid4().hex[:8]}")


def stored_rows(spark):
    return spark.createDataFrame(
        [("day", "ST1|GEN.P|9998409030399", "ST1", "2020-06-01 00:00:00", "GEN.P", 1.5, "kW",
          dt.datetime(2020, 6, 2))],
        "period string, row_key string, measure_point_id string, sample_time string, "
        "measure_tag string, value1 double, unit string, loaded_at timestamp"
    ).withColumn("value1", F.col("value1").cast("decimal(28,6)"))


def candidates(spark):
    rows = [("day", "2020-06", "ST1|GEN.P|9998409030399", "ST1", "2020-06-01 00:00:00", "GEN.P", 2.0, "kW", 1, 1),
            ("day", "2020-06", "ST1|GEN.P|9998409030399", "ST1", "2020-06-01 00:00:00", "GEN.P", 3.0, "kW", 2, 1),
            ("month", "2020-06", "ST2|GEN.P|9998409030399", "ST2", "2020-06-01 00:00:00", "GEN.P", 4.0, "kW", 1, 2)]
    df = spark.createDataFrame(rows, "period string, sample_month string, row_key string, "
                               "measure_point_id string, sample_time string, measure_tag string, "
                               "value1 double, unit string, a long, b long")
    return df.withColumn("version", F.struct(F.lit(dt.datetime(2024, 1, 1)).alias("t"),
                                             F.col("a").alias("a"), F.col("b").alias("b")))


def table_rows(table):
    return sorted((r["period"], r["row_key"], float(r["value1"]), r["source"]) for r in table.read().collect())


def test_upsert_replaces_by_version_and_replay_changes_nothing(spark):
    prepare(spark)
    root = fresh(spark, "upsert")
    table = ServingTable(spark, f"{root}/serving", f"{root}/landing")
    table.create(stored_rows(spark))
    report = sorted(tuple(r) for r in table.upsert(candidates(spark), "requests").collect())
    assert [(p, a) for p, _, a, *_ in report] == [("day", "update"), ("month", "insert")]
    first = table_rows(table)
    assert first == [("day", "ST1|GEN.P|9998409030399", 3.0, "requests"),
                     ("month", "ST2|GEN.P|9998409030399", 4.0, "requests")]
    again = sorted(tuple(r)[2] for r in table.upsert(candidates(spark), "requests").collect())
    assert again == ["update", "update"]
    assert table_rows(table) == first


def message(id_, tag, value, time, period):
    # Made-up readings for the topic tests.
    return json.dumps({"type": 1, "dataMap": {"id": id_, "tag": tag, "value": value, "time": time,
                                              "dataType": period}, "dataStr": None}).encode()


def write_topic(spark, folder, n_files=4):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(40):
        part = i % 2
        payload = message(f"ST{i % 3}", "GEN.P", str(float(i)), f"2024-01-0{1 + i % 2} 00:00:00",
                          "day" if i % 5 else "month")
        if i == 7:
            payload = b"bad"
        # Later offsets of partition 1 carry older broker times than partition 0.
        when = base + dt.timedelta(minutes=(i if part == 0 else 40 - i))
        rows.append(("meter-readings", part, i // 2, when, None, payload))
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    chunk = len(rows) // n_files
    for k in range(n_files):
        part_df = df.where((F.col("kafka_offset") >= k * chunk // 2) & (F.col("kafka_offset") < (k + 1) * chunk // 2))
        part_df.coalesce(1).write.mode("append").parquet(folder)


def final_rows(load):
    return sorted(tuple(r) for r in load.final().collect())


def test_published_offsets_are_contiguous_per_partition(spark):
    prepare(spark)
    root = fresh(spark, "publish")
    msgs = spark.range(0, 500, numPartitions=7).select(
        F.col("id").alias("request_id"), F.lit(1).alias("seq"),
        F.concat(F.lit("k"), (F.col("id") % 13).cast("string")).alias("key"),
        F.encode(F.col("id").cast("string"), "UTF-8").alias("payload"))
    log = publish_folder(spark, msgs, f"{root}/topic", "t", f"{root}/landing", partitions=4)
    publish_folder(spark, msgs, f"{root}/topic", "t", f"{root}/landing", partitions=4)
    assert log.count() == 500
    back = spark.read.parquet(f"{root}/topic")
    stats = back.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("n"), F.min("kafka_offset").alias("lo"),
        F.max("kafka_offset").alias("hi"), F.countDistinct("kafka_offset").alias("d")).collect()
    assert sum(r["n"] for r in stats) == 1000
    for r in stats:
        assert r["lo"] == 0 and r["hi"] == r["n"] - 1 and r["d"] == r["n"]
