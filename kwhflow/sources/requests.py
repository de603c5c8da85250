"""JSON request intake sources.

A JSON request is ``{tagFlag, timeType, list: [{id, tag, time, value}]}``.
Stored, a request is one ``meter_requests`` row and its list elements are
``meter_readings`` rows keyed by ``(request_id, seq)``; request documents can
also be read from JSON-lines files.  Either way the result is the canonical
readings frame used by the normaliser:

``request_id, received_at, seq, flag, period, meter_id, tag, sample_time, value``

``received_at`` then ``request_id`` give arrival order; ``seq`` is the
1-based position in the request's list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUEST_DOCUMENT_SCHEMA = (
    "requestId BIGINT, receivedAt TIMESTAMP, tagFlag STRING, timeType STRING, "
    "list ARRAY<STRUCT<id: STRING, tag: STRING, time: STRING, value: STRING>>"
)


def json_requests(requests: DataFrame) -> DataFrame:
    """Requests submitted as JSON, with their measure flag and period as sent."""
    return requests.where(F.col("channel") == F.lit("json")).select(
        "request_id", "received_at",
        F.col("tag_flag").alias("flag"), F.col("time_type").alias("period"),
    )


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Readings with redelivered copies removed: one row per (request_id, seq).

    Copies are whole-row equal, so any copy may stand for the key.  The
    de-duplication is an aggregate, so copies collapse map-side before the
    shuffle even when one key has very many of them.
    """
    return readings.distinct()


def json_readings(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Canonical readings of JSON requests (one row per distinct reading)."""
    rd = distinct_readings(
        readings.select("request_id", "seq", "meter_id", "tag", "sample_time", "value"))
    return rd.join(json_requests(requests), "request_id").select(
        "request_id", "received_at", "seq", "flag", "period",
        "meter_id", "tag", "sample_time", "value",
    )


def read_request_documents(spark: SparkSession, path: str) -> DataFrame:
    """Flatten JSON-lines request documents into readings.

    ``value`` is declared as text so that both numbers and quoted numbers
    parse; a missing value reads as 0.0.  ``seq`` is the 1-based position of
    the element in its request's list.
    """
    docs = spark.read.schema(REQUEST_DOCUMENT_SCHEMA).json(path)
    return docs.select(
        F.col("requestId").alias("request_id"),
        F.col("receivedAt").alias("received_at"),
        F.col("tagFlag").alias("flag"),
        F.col("timeType").alias("period"),
        F.posexplode("list").alias("pos", "item"),
    ).select(
        "request_id", "received_at",
        (F.col("pos") + 1).cast("int").alias("seq"),
        "flag", "period",
        F.col("item.id").alias("meter_id"),
        F.col("item.tag").alias("tag"),
        F.col("item.time").alias("sample_time"),
        F.coalesce(F.col("item.value").try_cast("double"), F.lit(0.0)).alias("value"),
    )
