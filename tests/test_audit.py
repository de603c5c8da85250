"""The serving table's history, lost writes and recovered readings agree with the tables that the loads write."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from kwhflow.plans import serving_jobs

VERSION = "struct<t: timestamp, a: bigint, b: bigint>"
KEYS = ["period", "row_key", "value1"]


def day(n):
    return dt.datetime(2024, 1, n)


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_a_rollback_takes_back_what_the_last_month_wrote(spark, sf0001, tmp_path):
    target = str(tmp_path / "table")
    report = serving_jobs.load_rollback(spark, sf0001, target).cache()
    table = serving_jobs.ServingTable(spark, f"{target}/serving", f"{target}/landing")
    left = table.read().select("period", "row_key", F.col("value1").cast("double"))
    full = serving_jobs.serving_from_requests(spark, sf0001).select(KEYS)
    keys = ["period", "row_key"]
    assert rows(full.join(report, keys, "left_anti")) == rows(left.join(report, keys, "left_anti"))
    assert rows(full.join(report, keys, "left_semi")) == rows(report.select(*keys, "removed_value1"))
    assert rows(left.join(report, keys, "left_semi")) == rows(
        report.where("action = 'restore'").select(*keys, "restored_value1"))
    assert {r.action for r in report.select("action").distinct().collect()} == {"delete", "restore"}
