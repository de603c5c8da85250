"""Publishing messages to a topic.

With a broker, messages go out through Spark's Kafka sink
(:func:`publish_kafka`) and the broker assigns offsets.  Offline, a folder of
Parquet files in the topic layout (see :mod:`kwhflow.sources.topic`) stands
in for the broker; :func:`publish_folder` then assigns partitions and
offsets itself:

* the partition is a hash of the message key (of request and position when
  the key is null), as a keyed producer does;
* offsets continue each partition's log contiguously.  They are numbered
  without gathering a partition in one task: each input task numbers its own
  rows per partition, and a small table of per-task counts turns those local
  numbers into offsets.

One writer appends to a topic folder at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwhflow.sources.topic import TOPIC_SCHEMA

DEFAULT_PARTITIONS = 6


def publish_kafka(messages: DataFrame, topic: str, options: dict[str, str]) -> None:
    """Send ``key``/``payload`` messages to a Kafka topic (needs the Kafka connector)."""
    (messages.select(F.col("key").cast("binary").alias("key"), F.col("payload").alias("value"))
     .write.format("kafka").options(**options).option("topic", topic).save())


def _end_offsets(spark: SparkSession, folder: str) -> DataFrame:
    try:
        log = spark.read.schema(TOPIC_SCHEMA).parquet(folder)
    except AnalysisException:
        # A topic folder that does not exist yet: every partition starts at 0.
        return spark.createDataFrame([], "kafka_partition INT, end_offset BIGINT")
    return log.groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("end_offset"))


def publish_folder(spark: SparkSession, messages: DataFrame, folder: str, topic: str,
                   landing: str, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Append ``messages`` (``key, payload, request_id, seq``) to a topic folder.

    Returns the publish log: request_id, seq, kafka_partition, kafka_offset.
    """
    stage = f"{landing}/{uuid.uuid4().hex}"
    by_key = F.pmod(F.hash(F.col("key")), F.lit(partitions))
    by_position = F.pmod(F.hash(F.col("request_id"), F.col("seq")), F.lit(partitions))
    (messages.select(
        "key", "payload", "request_id", "seq",
        F.when(F.col("key").isNotNull(), by_key).otherwise(by_position).cast("int")
        .alias("kafka_partition"),
        F.spark_partition_id().alias("task"),
        F.monotonically_increasing_id().alias("local"),
    ).write.parquet(stage))
    staged = spark.read.parquet(stage)
    counts = staged.groupBy("kafka_partition", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("kafka_partition").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (counts.withColumn("prior", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .join(_end_offsets(spark, folder), "kafka_partition", "left")
              .select("kafka_partition", "task",
                      (F.coalesce(F.col("end_offset"), F.lit(0)) + F.col("prior")).alias("start")))
    # Rows of one (partition, task) come from a single input task, so this
    # window's groups are bounded by the input split size, not by key skew.
    within = Window.partitionBy("kafka_partition", "task").orderBy("local")
    numbered = (staged.join(F.broadcast(starts), ["kafka_partition", "task"])
                .withColumn("kafka_offset",
                            F.col("start") + F.row_number().over(within) - F.lit(1)))
    (numbered.select(
        F.lit(topic).alias("topic"), "kafka_partition",
        F.col("kafka_offset").cast("bigint").alias("kafka_offset"),
        F.current_timestamp().alias("broker_time"),
        F.col("key").cast("binary").alias("msg_key"), "payload",
        "request_id", "seq",
    ).write.mode("append").parquet(f"{stage}-numbered"))
    published = spark.read.parquet(f"{stage}-numbered")
    published.select("topic", "kafka_partition", "kafka_offset", "broker_time", "msg_key",
                     "payload").write.mode("append").parquet(folder)
    return published.select("request_id", "seq", "kafka_partition", "kafka_offset")
