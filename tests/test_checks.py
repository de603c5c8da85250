"""Checks of stored readings on small rows made up for these tests, and their laws on the stored tables."""

from __future__ import annotations

import datetime as dt
import statistics
from decimal import Decimal

from kwhflow.operators import checks

NORMALISED = ("request_id long, received_at timestamp, seq int, measure string, period string, id string, tag string, "
              "sample_time string, value double")
KEYS = ["period", "row_key"]
DAY = "2024-01-01 00:00:00"


def at(hour):
    return dt.datetime(2024, 1, 5, hour)


def row_key(station, tag="GEN.kWh"):
    return f"{station}|{tag}|{9999999999999 - 1704067200}"


def test_channels_that_contradict_each_other_are_reported(spark):
    def rows(*values):
        return spark.createDataFrame([(request, at(hour), 1, "power", period, station, "GEN.kWh", DAY, value)
                                      for request, hour, period, station, value in values], NORMALISED)

    found = checks.channel_disagreements({
        "json": rows((1, 1, "day", "A", 5.0), (2, 2, "day", "A", 6.0), (3, 1, "day", "B", 1.0), (4, 2, "day", "B", 2.0),
                     (5, 1, "day", "C", 1.0000001), (6, 1, "hour", "D", 1.0), (7, 9, "month", "E", 0.0)),
        "form": rows((11, 3, "day", "A", 5.0), (12, 1, "day", "C", 1.0), (13, 2, "hour", "D", 2.0), (14, 1, "month", "E", 3.0)),
        "workbook": rows((21, 1, "day", "A", 5.0))})
    assert sorted(map(tuple, found.collect())) == [
        ("day", row_key("A"), 6.0, 5.0, 5.0, "form"), ("month", row_key("E"), 0.0, 3.0, None, "json")]


def test_values_over_a_hundred_medians_are_reported(spark):
    series = {"one": ["5000"], "even": ["0.29", "0.29", "29", "0.1"], "past": ["0.29", "0.29", "29.000001", "0.1"],
              "signs": ["-1", "-1", "-101", "100"], "zero": ["0", "0", "0", "-0.000001"],
              "between": ["1", "2", "150", "150.000001"], "empty": [None, "1", "1", "101"]}
    stored = spark.createDataFrame(
        [("day", f"{station}{i}", station, "GEN.kWh", value and Decimal(value))
         for station, values in series.items() for i, value in enumerate(values)],
        "period string, row_key string, measure_point_id string, measure_tag string, value1 decimal(28,6)")
    found = {r.row_key: r.usual_value1 for r in checks.implausible_values(stored).collect()}
    assert found == {"past2": 0.29, "signs2": -1.0, "zero3": 0.0, "empty3": 1.0}


def test_sums_over_different_units_are_reported(spark):
    def request(number, hour, flag, *readings):
        return [(number, at(hour), i, flag, "day", meter, tag, DAY, value) for i, (meter, tag, value) in enumerate(readings, 1)]

    readings = spark.createDataFrame([
        *request(1, 1, "CurkWhRec", ("a", "GEN.kWh", 5.0), ("a", "GEN.P", 2.0), ("a", None, None), ("a", "GEN.CurkWhRec", 1.0)),
        *request(2, 1, "CurkWhRec", ("b", "GEN.P", 5.0), ("b", "GEN.kWh", 0.0)),
        *request(3, 2, "TotalVaporFlow", ("B", "GEN.P", 9.0)),  # replaces the sum before it
        *request(4, 1, "curkwhrec", ("c", "GEN.kWh", 5.0), ("c", "GEN.CurkWhRecFee1", 2.0)),
        *request(5, 1, "CurkWhRec", ("d", None, 5.0), ("d", "GEN.kWh", 2.0)),  # is not stored
        *request(6, 1, "CurkWhRec", ("e", "GEN.P", 0.1), ("e", "gen.kwh", 0.2), ("e", "GEN.kWh", 1e300), ("e", "GEN.P", -1e300)),
    ], "request_id long, received_at timestamp, seq int, flag string, period string, meter_id string, tag string, "
       "sample_time string, value double")
    accounts = spark.createDataFrame([(c, c.upper()) for c in "abcde"], "account_id string, station_id string")
    found = {r.row_key: tuple(r)[2:] for r in checks.mixed_unit_sums(readings, accounts).collect()}
    assert found.pop(row_key("E", "GEN.P"))[3] == 2
    assert found == {row_key("A"): (1, "kW·h", 8.0, 2, 2.0)}
