"""Jobs over the reading topic: decoding, offsets and the streaming load."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhflow import tables
from kwhflow.functions.times import parse_sample_time
from kwhflow.operators import offsets as off
from kwhflow.operators.serving import last_write_wins
from kwhflow.session import prepare, run_folder
from kwhflow.sources import topic as tp
from kwhflow.streaming.ingest import (StreamLoad, consumed_filter, decode_messages, resume_filter, route_decoded,
                                      run_stream)


def _log_path(base: str) -> str:
    return tables.table_path(base, "topic_log")


def _log_stream(spark: SparkSession, base: str) -> DataFrame:
    """The reading topic as a stream, cut into few micro-batches however many files its log has."""
    path = _log_path(base)
    return tp.stream_topic(spark, path, max_files_per_trigger=tp.files_per_batch(spark, path))


def message_decode(spark: SparkSession, base: str) -> DataFrame:
    """Every message of every topic, decoded into a typed reading."""
    prepare(spark)
    return decode_messages(tp.read_topic(spark, _log_path(base), topic=None)).select(
        "topic", "kafka_partition", "kafka_offset", "status", "id", "tag", "value", "time",
        "data_type")


def corrupt_message_check(spark: SparkSession, base: str) -> DataFrame:
    """Messages that do not decode, quarantined with their reason and size."""
    prepare(spark)
    folder = run_folder(spark, "corrupt_message_check")
    bad = (decode_messages(tp.read_topic(spark, _log_path(base), topic=None))
           .where(F.col("status") != F.lit("ok"))
           .select("topic", "kafka_partition", "kafka_offset",
                   F.col("status").alias("reason"), F.col("bytes").cast("int").alias("bytes")))
    bad.write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


class CorruptMessages(ValueError):
    """Raised by the strict check when a batch holds undecodable messages."""


def check_batch_strict(messages: DataFrame) -> None:
    """Fail when any message of the batch does not decode."""
    bad = decode_messages(messages).where(F.col("status") != F.lit("ok"))
    first = bad.select("topic", "kafka_partition", "kafka_offset", "status").first()
    if first is not None:
        raise CorruptMessages(
            f"{first['topic']}[{first['kafka_partition']}]@{first['kafka_offset']}: {first['status']}")


def topic_scan(spark: SparkSession, base: str) -> DataFrame:
    """What each partition of the reading topic delivered, read as a stream.

    A streaming aggregate (state kept by Spark across micro-batches) whose
    complete result is rewritten after every batch; min and max do not
    depend on how the stream is cut.
    """
    prepare(spark)
    folder = run_folder(spark, "topic_scan")
    stream = _log_stream(spark, base)
    summary = stream.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.min("broker_time").alias("first_time"),
        F.max("broker_time").alias("last_time"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/summary")

    query = (summary.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/summary")


def offset_ledger_scan(spark: SparkSession, base: str) -> DataFrame:
    """Start offset of each reading-topic partition: ledger, else earliest."""
    prepare(spark)
    return tp.start_offsets(tp.read_topic(spark, _log_path(base)),
                            tables.read(spark, base, "offset_ledger"))


def offset_high_water(spark: SparkSession, base: str) -> DataFrame:
    """Next offset to read for each topic partition."""
    prepare(spark)
    return off.high_water(tp.read_topic(spark, _log_path(base), topic=None))


def consumed_from_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Reading-topic messages at or after the stored ledger positions."""
    ledger = tables.read(spark, base, "offset_ledger")
    return resume_filter(tp.read_topic(spark, _log_path(base)), ledger)


def offset_ledger_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The ledger after loading the reading topic to its end; it moves once the data is stored."""
    prepare(spark)
    load = StreamLoad(spark, run_folder(spark, "offset_ledger_upsert"))
    folder, ledger = load.folder, tables.read(spark, base, "offset_ledger")
    consumed = consumed_from_ledger(spark, base)
    load.table.create(tables.read(spark, base, "serving_rows"))
    load.table.upsert(route_decoded(decode_messages(consumed)).where(F.col("reason").isNull()), source="stream")
    new = off.upsert_ledger(ledger, consumed, int(time.time() * 1000))
    new.write.parquet(f"{folder}/ledger")
    return spark.read.parquet(f"{folder}/ledger")


def subscription_start_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Where a subscription to each topic starts, so that no consumed message is read again."""
    prepare(spark)
    return off.start_offsets(tp.read_topic(spark, _log_path(base), topic=None), tables.read(spark, base, "offset_ledger"))


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """How far the stored positions trail each reading-topic partition's end."""
    prepare(spark)
    ledger = tables.read(spark, base, "offset_ledger").where(F.col("topic") == F.lit(tp.READING_TOPIC))
    return off.consumer_lag(tp.read_topic(spark, _log_path(base)), ledger)


def duplicate_message_report(spark: SparkSession, base: str) -> DataFrame:
    """Payloads a producer retry delivered more than once within a partition."""
    prepare(spark)
    return off.duplicate_messages(tp.read_topic(spark, _log_path(base), topic=None))


def _stream_load(spark: SparkSession, base: str, job: str, resume: bool,
                 target: str | None = None) -> StreamLoad:
    """Run the stream into the folder ``target``; one that was stopped there goes on from its checkpoint."""
    prepare(spark)
    load = StreamLoad(spark, target or run_folder(spark, job))
    ledger = tables.read(spark, base, "offset_ledger")
    if not load.is_seeded():
        load.seed(tables.read(spark, base, "serving_rows"), ledger)
    messages = _log_stream(spark, base)
    if resume:
        messages = resume_filter(messages, ledger)
    run_stream(load, messages)
    return load


def stream_ingest(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Streaming load of the whole reading topic into the serving tables of ``target``, by default new ones."""
    return _stream_load(spark, base, "stream_ingest", resume=False, target=target).final()


def stream_resume(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Streaming load that starts at the stored ledger positions, or at the checkpoint that ``target`` has."""
    return _stream_load(spark, base, "stream_resume", resume=True, target=target).final()


def late_correction(spark: SparkSession, base: str) -> DataFrame:
    """Stream winners whose sample time is more than 7 days older than their message."""
    load = _stream_load(spark, base, "late_correction", resume=False)
    won = load.table.read().where(F.col("source") == F.lit("stream"))
    parsed = parse_sample_time(F.col("sample_time"))
    stored = tables.read(spark, base, "serving_rows").select(
        "period", "row_key", F.lit(True).alias("replaced"))
    late = won.select(
        "period", "row_key", F.col("version.t").alias("broker_time"), parsed.alias("parsed"),
    ).where(F.col("broker_time") > F.col("parsed") + F.expr("INTERVAL 7 DAYS"))
    return late.join(stored, ["period", "row_key"], "left").select(
        "period", "row_key", "broker_time",
        F.floor((F.unix_micros("broker_time") - F.unix_micros("parsed")) / F.lit(86_400_000_000))
        .cast("int").alias("lag_days"),
        F.coalesce(F.col("replaced"), F.lit(False)).alias("replaced"))


def current_tables(spark: SparkSession, target: str) -> StreamLoad:
    """The newest complete rebuild below ``target``; its folder name begins with the time."""
    return StreamLoad(spark, spark.read.parquet(f"{target}/_current").agg(F.max("current")).first()[0])


def serving_rebuild_from_topic(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Day and month tables rebuilt from scratch by replaying the whole topic.

    The rebuild writes fresh tables below ``target`` and then adds them to its ``_current`` list,
    so readers, who open the last one listed, switch only to complete tables.
    """
    prepare(spark)
    root = target or run_folder(spark, "serving_rebuild_from_topic")
    load = StreamLoad(spark, f"{root}/v-{int(time.time() * 1000)}")
    load.seed(None, spark.createDataFrame([], tp.LEDGER_SCHEMA))
    # Land the decoded topic once; routing then reads plain columns instead of
    # re-parsing JSON wherever a filter is pushed down.
    decode_messages(tp.read_topic(spark, _log_path(base))).write.parquet(f"{load.folder}/decoded")
    routed = route_decoded(spark.read.parquet(f"{load.folder}/decoded"))
    load.table.upsert(routed.where(F.col("reason").isNull()), source="stream")
    spark.createDataFrame([(load.folder,)], "current STRING").write.mode("append").parquet(
        f"{root}/_current")
    return current_tables(spark, root).final().drop("from_stream")


def current_log(spark: SparkSession, target: str) -> str:
    """The folder of the newest complete log below ``target``, for :func:`~kwhflow.sources.topic.read_topic` and streams."""
    return spark.read.parquet(f"{target}/_current").agg(F.max("current")).first()[0]


def topic_compaction(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Shrink the reading topic to what is unread and what still holds the last write of a stored row.

    The new log keeps each message at its offset, and other topics whole. It is added to the ``_current``
    list of ``target`` once it is complete; until then readers stay with the log before. Nothing is removed
    from that one, so whoever owns it can drop it when no reader is left.
    """
    prepare(spark)
    root = target or run_folder(spark, "topic_compaction")
    folder = f"{root}/v-{int(time.time() * 1000)}"
    log, ledger = tp.read_topic(spark, _log_path(base), topic=None), tables.read(spark, base, "offset_ledger")
    reading = F.col("topic") == F.lit(tp.READING_TOPIC)
    messages = log.where(reading)
    # Decoded once and stored, so that routing reads plain columns; payloads stay out of the search for the winners.
    decode_messages(messages).write.parquet(f"{folder}/decoded")
    routed = route_decoded(spark.read.parquet(f"{folder}/decoded")).where(F.col("reason").isNull())
    winners = last_write_wins(routed).select(
        F.col("version.a").cast("int").alias("kafka_partition"), F.col("version.b").alias("kafka_offset"))
    latest = consumed_filter(messages, ledger).join(winners, ["kafka_partition", "kafka_offset"], "left_semi")
    kept = (latest.withColumn("reason", F.lit("latest"))
            .unionByName(resume_filter(messages, ledger).withColumn("reason", F.lit("unread")))
            .unionByName(log.where(~F.coalesce(reading, F.lit(False))).withColumn("reason", F.lit(None).cast("string"))))
    # In offset order, so that a resumed load can skip what it has passed.
    kept.sortWithinPartitions("topic", "kafka_partition", "kafka_offset").write.parquet(f"{folder}/log")
    spark.createDataFrame([(f"{folder}/log",)], "current STRING").write.mode("append").parquet(f"{root}/_current")
    return spark.read.parquet(current_log(spark, root)).where(reading).select("kafka_partition", "kafka_offset", "reason")
