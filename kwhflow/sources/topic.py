"""The reading topic and the consumer offset ledger.

Messages use one column layout whatever carries them:

``topic, kafka_partition, kafka_offset, broker_time, msg_key, payload``

A Kafka subscription is mapped onto it by :func:`from_kafka`; offline, a
folder of Parquet files in this layout stands in for the broker (the
``topic_log`` table is such a log).  Batch and streaming readers share the
layout, so every transform downstream works on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READING_TOPIC = "meter-readings"
RUN_BATCHES = 4

TOPIC_SCHEMA = ("topic STRING, kafka_partition INT, kafka_offset BIGINT, broker_time TIMESTAMP, "
                "msg_key BINARY, payload BINARY")
LEDGER_SCHEMA = "topic STRING, kafka_partition INT, kafka_offset BIGINT, create_time BIGINT"


def from_kafka(kafka: DataFrame) -> DataFrame:
    """Kafka source columns mapped onto the topic layout."""
    return kafka.select(
        F.col("topic"), F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("broker_time"),
        F.col("key").alias("msg_key"), F.col("value").alias("payload"))


def _glob(path: str) -> str:
    """A path the file stream source accepts for a single file or a folder."""
    path = path.rstrip("/")
    if path.endswith(".parquet") and "[" not in path:
        # Streams list files under a glob; a one-character class keeps the
        # name while making it a pattern.
        return path[:-1] + "[t]"
    return path


def read_topic(spark: SparkSession, path: str, topic: str | None = READING_TOPIC) -> DataFrame:
    """All messages of a topic log (batch)."""
    df = spark.read.schema(TOPIC_SCHEMA).parquet(path)
    return df if topic is None else df.where(F.col("topic") == F.lit(topic))


def stream_topic(spark: SparkSession, path: str, topic: str | None = READING_TOPIC,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages of a topic log as a stream, from the earliest offset.

    ``max_files_per_trigger`` caps each micro-batch (for Kafka the matching
    cap is ``maxOffsetsPerTrigger``).
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(_glob(path))
    return df if topic is None else df.where(F.col("topic") == F.lit(topic))


def files_per_batch(spark: SparkSession, path: str) -> int:
    """The cap for a run that drains a topic log: its files in at most ``RUN_BATCHES`` micro-batches.

    Every batch has a fixed cost and rewrites the stored rows that it touches. A cap that did not grow with
    the log would make the work of a run grow with the log's square.
    """
    files = len(spark.read.schema(TOPIC_SCHEMA).parquet(path).inputFiles())
    return max(1, -(-files // RUN_BATCHES))


def start_offsets(messages: DataFrame, ledger: DataFrame, topic: str = READING_TOPIC) -> DataFrame:
    """Where each partition of ``topic`` starts: the ledger offset, else the earliest.

    Columns: kafka_partition, start_offset, from_ledger.  Ledger rows of other
    topics are ignored.
    """
    parts = (messages.where(F.col("topic") == F.lit(topic))
             .groupBy("kafka_partition").agg(F.min("kafka_offset").alias("earliest")))
    stored = (ledger.where(F.col("topic") == F.lit(topic))
              .groupBy("kafka_partition").agg(F.max("kafka_offset").alias("stored")))
    return parts.join(stored, "kafka_partition", "left").select(
        "kafka_partition",
        F.coalesce(F.col("stored"), F.col("earliest")).alias("start_offset"),
        F.col("stored").isNotNull().alias("from_ledger"))
