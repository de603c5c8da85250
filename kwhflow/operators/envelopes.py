"""Batch envelopes and publish status.

An envelope wraps one request's normalised rows for export: a status code
and the rows ordered by position.  A request's envelope is the same size as
the request document it answers, which arrived as one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENVELOPE_ITEM = ("seq", "id", "tag", "value", "time", "dataType")


def batch_envelopes(requests: DataFrame, normalised: DataFrame) -> DataFrame:
    """One envelope per request: request_id, status_code '200', rows, result."""
    items = normalised.select(
        "request_id",
        F.struct(F.col("seq").cast("int").alias("seq"), "id", "tag",
                 F.col("value").cast("double").alias("value"),
                 F.col("sample_time").alias("time"),
                 F.col("period").alias("dataType")).alias("item"))
    lists = items.groupBy("request_id").agg(F.sort_array(F.collect_list("item")).alias("result"))
    return requests.select("request_id").join(lists, "request_id", "left").select(
        "request_id", F.lit("200").alias("status_code"),
        F.coalesce(F.size("result"), F.lit(0)).cast("int").alias("rows"),
        F.coalesce(F.col("result"), F.array().cast(
            "array<struct<seq:int,id:string,tag:string,value:double,time:string,dataType:string>>"))
        .alias("result"))


def envelope_gate(envelopes: DataFrame) -> DataFrame:
    """The rows of envelopes whose status is exactly '200', one per element."""
    passed = envelopes.where(F.col("status_code") == F.lit("200"))
    return passed.select("request_id", F.explode("result").alias("r")).select(
        "request_id", "r.seq", "r.id", "r.tag", "r.value", "r.time",
        F.col("r.dataType").alias("data_type"))


def publish_status(requests: DataFrame, published: DataFrame) -> DataFrame:
    """Per request: messages published and status '200' (any) or '500' (none).

    ``published`` has one row per published message with its request_id.
    """
    counts = published.groupBy("request_id").agg(F.count(F.lit(1)).alias("published"))
    return requests.join(counts, "request_id", "left").select(
        "*", F.coalesce(F.col("published"), F.lit(0)).cast("bigint").alias("n")
    ).drop("published").withColumnRenamed("n", "published").withColumn(
        "status", F.when(F.col("published") > 0, F.lit("200")).otherwise(F.lit("500")))
