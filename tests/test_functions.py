"""Column functions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kwhflow.functions import keys, labels, messages, numbers, times, units


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_reverse_epoch_accepts_unpadded_and_trailing_text(spark):
    got = one_col(spark, ["2024-01-01 00:00:00", "2024-3-5 0:0:0", "2024-01-01 00:00:00.0",
                          " 2024-01-01 00:00:00", "2024/01/01 00:00:00", "2024-02-30 00:00:00",
                          "2024-01-01", "not-a-time", "", None], times.reverse_epoch)
    base = 9999999999999 - 1704067200
    assert got[0] == base
    assert got[1] == 9999999999999 - int(dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc).timestamp())
    assert got[2] == base
    assert got[3:] == [None] * 7


def test_later_time_gives_smaller_reverse(spark):
    a, b = one_col(spark, ["2024-01-01 00:00:00", "2024-01-01 00:00:01"], times.reverse_epoch)
    assert b < a


def test_row_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("ST1", "GEN.P", "2020-06-01 00:00:00"), (None, "GEN.P", "2020-06-01 00:00:00"),
                                ("A|B", "GEN.P", "2020-06-01 00:00:00"), ("ST1", "GEN.P", "bad")],
                               "id string, tag string, t string")
    got = [r[0] for r in df.select(keys.row_key(F.col("id"), F.col("tag"), F.col("t"))).collect()]
    assert got == ["ST1|GEN.P|9998409030399", None, "A|B|GEN.P|9998409030399", None]


def test_unit_of_tag_matches_exactly(spark):
    tags = ["GEN.CurkWhRec", "GEN.kWh", "GEN.CurkWhRecFee1", "GEN.CurkWhRecFee2", "GEN.CurkWhRecFee4",
            "GEN.P", "GEN.CurkWhRecFee3", "GEN.TotalVaporFlow", "gen.kwh", " GEN.P", None]
    got = one_col(spark, tags, units.unit_of)
    assert got == ["kW·h"] * 5 + ["kW"] + [None] * 5


def test_unit_sql_function_agrees(spark):
    units.register_unit_function(spark, "unit_of_tag_test")
    got = spark.sql("SELECT unit_of_tag_test('GEN.P'), unit_of_tag_test('GEN.kWh'), "
                    "unit_of_tag_test('x')").first()
    assert tuple(got) == ("kW", "kW·h", None)


def test_lenient_number(spark):
    got = one_col(spark, ["12.5kWh", "3,288", " 71.49", "abc", "", None, "-2e3x", ".5", "1e", "+7."],
                  numbers.lenient_number)
    assert got == [12.5, 3.0, 71.49, 0.0, 0.0, 0.0, -2000.0, 0.5, 1.0, 7.0]


def test_day_floor_formats(spark):
    got = one_col(spark, ["2024/1/5 17:30", "2024-01-06", "1/5/2024", "2023-12-30 02:00:00",
                          "2024/1/5", "yesterday", "", None, "2024-02-30", "2024-01-06 17:30"],
                  times.day_floor)
    assert got == ["2024-01-05 00:00:00", "2024-01-06 00:00:00", "2024-01-05 00:00:00",
                   "2023-12-30 00:00:00", "2024-01-05 00:00:00", None, None, None, None, None]


def test_format_sample_time_drops_fractions(spark):
    ts = dt.datetime(2024, 6, 8, 0, 0, 0, 500000)
    got = one_col(spark, [ts, None], times.format_sample_time, "timestamp")
    assert got == ["2024-06-08 00:00:00", None]


def test_label_decode(spark):
    assert one_col(spark, ["POWER", "电量", "STEAM", "蒸汽", "power", None], labels.decode_flag) == [
        "CurkWhRec", "CurkWhRec", "TotalVaporFlow", "TotalVaporFlow", None, None]
    assert one_col(spark, ["DAY", "日", "MONTH", "月", "day", None], labels.decode_period) == [
        "day", "day", "month", "month", None, None]


def test_message_round_trip_and_bad_payloads(spark):
    df = spark.createDataFrame(
        [("ST1", "GEN.P", 1.0e7, "2024-01-01 00:00:00", "day", 7, 3),
         (None, "GEN.kWh", 12.5, None, "month", 8, 1)],
        "id string, tag string, value double, time string, period string, request_id long, seq int")
    enc = df.select(messages.encode_payload(*[F.col(c) for c in df.columns]).alias("p"))
    dec = [r["m"] for r in enc.select(messages.decode_payload(F.col("p")).alias("m")).collect()]
    assert dec[0]["status"] == "ok" and dec[0]["value"] == 1.0e7 and dec[0]["id"] == "ST1"
    assert dec[1]["id"] is None and dec[1]["time"] is None and dec[1]["data_type"] == "month"
    # Made-up corrupt payloads for the decoder.
    raw = [None, b"abcd", b"{\"a\":1}", b'{"type":1,"dataMap":{"id":"A', b'{"dataMap":{"value":"x"}}',
           b'{"dataMap":{"id":"S"}}', b"\xff\xfe\xfd\xfc\xfb"]
    bad = spark.createDataFrame([(r,) for r in raw], "p binary")
    got = [(r["m"]["status"], r["m"]["value"]) for r in
           bad.select(messages.decode_payload(F.col("p")).alias("m")).collect()]
    assert got == [("too_short", None), ("too_short", None), ("undecodable", None),
                   ("undecodable", None), ("bad_value", None), ("ok", 0.0), ("undecodable", None)]
