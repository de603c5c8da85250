"""Jobs over web form posts and the labels of forms and uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhflow.functions.labels import decode_flag, decode_period
from kwhflow.functions.numbers import lenient_number as lenient
from kwhflow.functions.times import day_floor as floor_day
from kwhflow.plans.context import Intake
from kwhflow.sources.forms import scan_payloads

LABELLED_CHANNELS = ("form", "xlsx", "xls")


def decoded_labels(requests: DataFrame) -> DataFrame:
    """Flag and period of form and upload requests, decoded from their labels."""
    return requests.where(F.col("channel").isin(*LABELLED_CHANNELS)).select(
        "request_id", "received_at", "channel",
        decode_flag(F.col("tag_flag")).alias("flag"),
        decode_period(F.col("time_type")).alias("period"),
    )


def label_decode(spark: SparkSession, base: str) -> DataFrame:
    """Measure flag and period of every form and upload request."""
    return decoded_labels(Intake(spark, base).requests).select("request_id", "flag", "period")


def form_payload_scan(spark: SparkSession, base: str) -> DataFrame:
    """Completed readings of every form body."""
    return scan_payloads(Intake(spark, base).table("form_posts"))


def day_floor(spark: SparkSession, base: str) -> DataFrame:
    """Midnight of each form reading's day."""
    rows = scan_payloads(Intake(spark, base).table("form_posts"))
    return rows.select("request_id", "position", "time_text",
                       floor_day(F.col("time_text")).alias("day_start"))


def lenient_number(spark: SparkSession, base: str) -> DataFrame:
    """Each form reading's value read by its leading number."""
    rows = scan_payloads(Intake(spark, base).table("form_posts"))
    return rows.select("request_id", "position", "value_text",
                       lenient(F.col("value_text")).alias("value"))
