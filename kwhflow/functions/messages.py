"""Topic message codec.

A normalised reading travels as a UTF-8 JSON message
``{"type":1,"dataMap":{...string entries...},"dataStr":null}``.  Encoding and
decoding are Column expressions, so both run inside generated code on the
executors; no per-row Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwhflow.functions.numbers import number_text

MESSAGE_TYPE = 1
MIN_PAYLOAD_BYTES = 5

_DATA_MAP_SCHEMA = ("dataMap STRUCT<id: STRING, tag: STRING, value: STRING, time: STRING, "
                    "dataType: STRING, request_id: STRING, seq: STRING>")


def encode_payload(id_col: Column, tag: Column, value: Column, time: Column,
                   period: Column, request_id: Column, seq: Column) -> Column:
    """Message bytes of one reading; null entries are kept as JSON null.

    The value is written as Spark prints a double ('1.0E7'), which reads back
    to the same double.
    """
    data_map = F.create_map(
        F.lit("id"), id_col,
        F.lit("tag"), tag,
        F.lit("value"), value.cast("string"),
        F.lit("time"), time,
        F.lit("dataType"), period,
        F.lit("request_id"), request_id.cast("string"),
        F.lit("seq"), seq.cast("string"),
    )
    message = F.struct(
        F.lit(MESSAGE_TYPE).alias("type"),
        data_map.alias("dataMap"),
        F.lit(None).cast("string").alias("dataStr"),
    )
    return F.encode(F.to_json(message, {"ignoreNullFields": "false"}), "UTF-8")


def message_key(id_col: Column, tag: Column) -> Column:
    return F.concat(id_col, F.lit("|"), tag)


def decode_payload(payload: Column) -> Column:
    """Struct ``status, id, tag, value, time, data_type`` of a message.

    status is 'too_short' (null or at most 4 bytes), 'undecodable' (not UTF-8
    JSON with a ``dataMap`` object), 'bad_value' (value text that is not a
    number) or 'ok'.  A missing value decodes to 0.0; fields are null unless
    the status is 'ok'.
    """
    long_enough = payload.isNotNull() & (F.octet_length(payload) >= MIN_PAYLOAD_BYTES)
    text = F.when(long_enough & F.is_valid_utf8(payload), payload.cast("string"))
    data = F.from_json(text, _DATA_MAP_SCHEMA)["dataMap"]
    value = number_text(data["value"])
    status = (F.when(~long_enough, F.lit("too_short"))
              .when(data.isNull(), F.lit("undecodable"))
              .when(value.isNull(), F.lit("bad_value"))
              .otherwise(F.lit("ok")))
    ok = status == F.lit("ok")
    return F.struct(
        status.alias("status"),
        F.when(ok, data["id"]).alias("id"),
        F.when(ok, data["tag"]).alias("tag"),
        F.when(ok, value).alias("value"),
        F.when(ok, data["time"]).alias("time"),
        F.when(ok, data["dataType"]).alias("data_type"),
        F.when(ok, data["request_id"]).try_cast("bigint").alias("request_id"),
        F.when(ok, data["seq"]).try_cast("int").alias("seq"),
    )


def decode_frame(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """``messages`` plus the decoded columns of :func:`decode_payload`.

    The JSON is parsed once, in its own projection, and the fields are read
    from that column; expanding a decoded struct field by field would make
    the optimizer repeat the parse for every field.
    """
    raw = F.col(payload)
    long_enough = raw.isNotNull() & (F.octet_length(raw) >= MIN_PAYLOAD_BYTES)
    parsed = messages.select(
        "*",
        long_enough.alias("_long_enough"),
        F.from_json(F.when(long_enough & F.is_valid_utf8(raw), raw.cast("string")),
                    _DATA_MAP_SCHEMA)["dataMap"].alias("_data"),
    )
    data = F.col("_data")
    value = number_text(data["value"])
    status = (F.when(~F.col("_long_enough"), F.lit("too_short"))
              .when(data.isNull(), F.lit("undecodable"))
              .when(value.isNull(), F.lit("bad_value"))
              .otherwise(F.lit("ok")))
    with_status = parsed.select("*", status.alias("status"), value.alias("_value"))
    ok = F.col("status") == F.lit("ok")
    return with_status.select(
        *[c for c in messages.columns],
        "status",
        F.when(ok, data["id"]).alias("id"),
        F.when(ok, data["tag"]).alias("tag"),
        F.when(ok, F.col("_value")).alias("value"),
        F.when(ok, data["time"]).alias("time"),
        F.when(ok, data["dataType"]).alias("data_type"),
        F.when(ok, data["request_id"]).try_cast("bigint").alias("request_id"),
        F.when(ok, data["seq"]).try_cast("int").alias("seq"),
    )
