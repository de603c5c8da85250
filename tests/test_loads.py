"""Loads into lasting tables, values beyond the stored type, and rejects."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from kwhflow.operators.normalise import power_sum
from kwhflow.operators.rejects import reading_reasons, rejected_readings
from kwhflow.plans import json_jobs, serving_jobs
from kwhflow.sinks.serving_table import ServingTable

READING = ("request_id long, received_at timestamp, seq int, flag string, period string, meter_id string, "
           "tag string, sample_time string, value double")


def test_values_beyond_the_stored_type_are_summed_and_rejected(spark):
    rows = [(1, None, i, "CurkWhRec", "day", "A1", "GEN.kWh", "2024-01-01 00:00:00", v)
            for i, v in enumerate([1e23, 2.5, None], 1)]
    readings = spark.createDataFrame(rows, READING)
    sums = power_sum(readings)
    assert sums.first()["value"] == 1e23 + 2.5
    reasons = reading_reasons(readings.withColumn("measure", F.lit("power")),
                              sums.withColumn("station_id", F.lit("S1"))).collect()
    assert {r.reason for r in reasons} == {"too_large"}


def test_rejected_readings_are_those_with_a_reason(spark):
    time, tag = "2024-01-01 00:00:00", "GEN.kWh"
    rows = [("power", "day", "A1", tag, time, 1.0), ("power", "day", "A1", "x", time, 2.0),  # one group, stored
            ("power", "day", "A2", "x", time, 1.0), ("power", "day", "A2", tag, time, 2.0),  # one group without a unit
            ("power", "day", None, tag, time, 1.0), ("power", "hour", "A2", tag, time, 1.0),
            ("power", "day", "A1", tag, "soon", 1.0), ("power", "day", "A3", tag, time, 1.0),
            ("steam", "day", "V1", tag, time, 1.0), ("steam", "day", "V1", "x", time, None), (None, "day", "V1", tag, time, 1.0)]
    readings = spark.createDataFrame(
        [(2 if row[1] == "hour" else 1, None, seq, *row) for seq, row in enumerate(rows)],
        "request_id long, received_at timestamp, seq int, measure string, period string, meter_id string, tag string, "
        "sample_time string, value double")
    sums = power_sum(readings.where("measure = 'power'")).withColumn(
        "station_id", F.when(F.col("account_id") != "A3", F.lit("S1")))
    found = rejected_readings(readings, sums)
    assert {r.seq: r.reason for r in found.collect()} == {
        2: "no_unit", 3: "no_unit", 4: "null_id", 5: "unrouted_period", 6: "bad_time", 7: "unmapped", 9: "no_unit",
        10: "unknown_measure"}
    assert sorted(map(str, found.collect())) == sorted(
        map(str, reading_reasons(readings, sums).where("reason is not null").select(found.columns).collect()))


def test_upsert_of_nothing_gives_an_empty_report(spark, tmp_path):
    table = ServingTable(spark, str(tmp_path / "serving"), str(tmp_path / "landing"))
    assert not table.exists()
    stored = spark.createDataFrame(
        [("day", "k", "S", "2024-01-01 00:00:00", "GEN.kWh", Decimal(1), "kWh", None)],
        "period string, row_key string, measure_point_id string, sample_time string, measure_tag string, "
        "value1 decimal(28,6), unit string, loaded_at timestamp")
    table.create(stored)
    assert table.exists()
    nothing = spark.createDataFrame([], "period string, sample_month string, row_key string, measure_point_id string, "
                                        "sample_time string, measure_tag string, value1 decimal(28,6), unit string, "
                                        "version struct<t: timestamp, a: bigint, b: bigint>")
    assert table.upsert(nothing, "test").select("action").count() == 0
    assert table.read().count() == 1


def test_monthly_loads_end_in_the_same_table_and_repeat_without_change(spark, sf0001, tmp_path):
    target = str(tmp_path / "lasting")
    first = serving_jobs.incremental_serving_load(spark, sf0001, target).orderBy("load_month").collect()
    columns = ["period", "row_key", "sample_time", "value1"]

    def rows(frame):
        return sorted(map(tuple, frame.select(columns).collect()))

    lasting = serving_jobs.serving_from_requests(spark, sf0001, target)
    assert rows(lasting) == rows(serving_jobs.serving_from_requests(spark, sf0001))
    sizes = [r.table_rows for r in first]
    assert [r.inserted for r in first[1:]] == [b - a for a, b in zip(sizes, sizes[1:])]


def test_incomplete_rows_are_in_the_rejects_table(spark, sf0001, tmp_path):
    target = str(tmp_path / "rejects")
    rows = json_jobs.complete_row_filter(spark, sf0001, target)
    rejected = spark.read.parquet(target)
    assert rejected.count() == rows.where("not complete").count() > 0
    assert rejected.where("reason is null").count() == 0


def test_huge_sums_that_meet_on_one_station_are_reported(spark, monkeypatch):
    sums = spark.createDataFrame(
        [(1, "S", "t", "x", 1, "A1", 1e33), (1, "S", "t", "x", 2, "A2", 2.0), (2, "S", "t", "x", 1, "A1", 0.1),
         (2, "S", "t", "x", 2, "A2", 0.2), (2, "S", "t", "x", 3, "A3", 0.7), (3, "S", "t", "x", 1, "A1", 5.0)],
        "request_id long, station_id string, tag string, sample_time string, seq int, account_id string, value double")
    monkeypatch.setattr(json_jobs, "Intake", lambda *_: None)
    monkeypatch.setattr(json_jobs, "_mapped_sums", lambda _: sums)
    found = {r.request_id: (r.accounts, r.winner_account, r.kept_value, r.lost_value)
             for r in json_jobs.station_collision_report(spark, "").collect()}
    assert found == {1: (2, "A2", 2.0, 1e33), 2: (3, "A3", 0.7, 0.3)}
