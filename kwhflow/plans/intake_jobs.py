"""Intake entry points: JSON requests, form posts and workbook uploads.

Each intake normalises its readings, publishes one message per normalised
row to the reading topic, keeps dropped readings (and rejected files) with a
reason, and reports a status per submission: '200' when at least one row was
published, else '500'.  The status says nothing about storage.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhflow.functions.messages import decode_frame, encode_payload, message_key
from kwhflow.operators import envelopes as env
from kwhflow.operators import normalise as norm
from kwhflow.operators.rejects import dropped_by_normaliser
from kwhflow.plans.context import Intake
from kwhflow.plans.form_jobs import decoded_labels
from kwhflow.plans.serving_jobs import load_serving, settle
from kwhflow.session import remove_folder, run_folder
from kwhflow.sinks.topic_folder import publish_folder
from kwhflow.sources import topic as tp
from kwhflow.sources import workbooks as wb
from kwhflow.sources.forms import form_readings, scan_payloads


def messages_of(normalised: DataFrame) -> DataFrame:
    """Keyed messages of normalised rows."""
    return normalised.select(
        "request_id", "seq",
        message_key(F.col("id"), F.col("tag")).alias("key"),
        encode_payload(F.col("id"), F.col("tag"), F.col("value"), F.col("sample_time"),
                       F.col("period"), F.col("request_id"), F.col("seq")).alias("payload"))


def publish(ctx: Intake, normalised: DataFrame, folder: str) -> DataFrame:
    """Publish normalised rows to ``<folder>/topic``; returns the publish log."""
    log = publish_folder(ctx.spark, messages_of(normalised), f"{folder}/topic",
                         tp.READING_TOPIC, f"{folder}/landing")
    log.write.parquet(f"{folder}/publish_log")
    return ctx.spark.read.parquet(f"{folder}/publish_log")


def write_drops(readings: DataFrame, folder: str, channel: str) -> None:
    dropped_by_normaliser(readings).select(
        F.lit(channel).alias("channel"), "request_id", "seq", "reason"
    ).write.parquet(f"{folder}/rejects")


# --- JSON -----------------------------------------------------------------

def json_request_intake(spark: SparkSession, base: str) -> DataFrame:
    """Normalise and publish every JSON request; status per request."""
    ctx = Intake(spark, base)
    folder = run_folder(spark, "json_request_intake")
    readings = ctx.json_readings.withColumn("measure", norm.measure_of(F.col("flag")))
    write_drops(readings, folder, "json")
    log = publish(ctx, ctx.normalised(), folder)
    reqs = ctx.requests.where(F.col("channel") == F.lit("json")).select("request_id")
    status = env.publish_status(reqs, log)
    rejected = (spark.read.parquet(f"{folder}/rejects")
                .where(F.col("reason") != F.lit("unknown_measure"))
                .groupBy("request_id").agg(F.count(F.lit(1)).alias("rejected")))
    return status.join(rejected, "request_id", "left").select(
        "request_id", "status", "published",
        F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"))


def topic_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish every normalised JSON row, then read the topic back decoded."""
    ctx = Intake(spark, base)
    folder = run_folder(spark, "topic_publish")
    publish(ctx, ctx.normalised(), folder)
    back = tp.read_topic(spark, f"{folder}/topic")
    return decode_frame(back.select("payload")).select(
        "request_id", "seq", "id", "tag", "value", "time", "data_type")


def batch_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Each JSON request's normalised rows wrapped in one envelope."""
    ctx = Intake(spark, base)
    reqs = ctx.requests.where(F.col("channel") == F.lit("json")).select("request_id")
    return env.batch_envelopes(reqs, ctx.normalised())


# --- forms ----------------------------------------------------------------

@dataclass
class ChannelIntake:
    """Normalised rows of one channel and its per-request summary."""

    normalised: DataFrame
    readings: DataFrame
    summary: DataFrame


def form_channel(ctx: Intake) -> ChannelIntake:
    labels = decoded_labels(ctx.requests).where(F.col("channel") == F.lit("form"))
    posts = ctx.table("form_posts")
    readings = form_readings(posts, labels.select("request_id", "received_at", "flag", "period"))
    normalised = norm.normalise(readings, ctx.id_map)
    counts = scan_payloads(posts).groupBy("request_id").agg(F.count(F.lit(1)).alias("readings"))
    summary = posts.select("request_id").join(counts, "request_id", "left").select(
        "request_id", F.coalesce(F.col("readings"), F.lit(0)).cast("bigint").alias("readings"))
    return ChannelIntake(normalised, readings, summary)


def form_intake(spark: SparkSession, base: str) -> DataFrame:
    """Parse, normalise and publish every form post; status per post."""
    ctx = Intake(spark, base)
    folder = run_folder(spark, "form_intake")
    chan = form_channel(ctx)
    write_drops(chan.readings.withColumn("measure", norm.measure_of(F.col("flag"))), folder, "form")
    log = publish(ctx, chan.normalised, folder)
    status = env.publish_status(chan.summary, log)
    return status.select("request_id", "readings", "published", "status")


# --- workbooks ------------------------------------------------------------

def workbook_channel(ctx: Intake) -> tuple[ChannelIntake, DataFrame]:
    books, rows = wb.assess(ctx.requests, ctx.table("workbook_cells"))
    labels = decoded_labels(ctx.requests).select("request_id", "flag", "period")
    scanned = wb.scan_rows(books, rows)
    readings = scanned.join(labels, "request_id").select(
        "request_id", "received_at", "seq", "flag", "period",
        F.col("id").alias("meter_id"), "tag", "sample_time", "value")
    normalised = norm.normalise(readings, ctx.id_map)
    counts = scanned.groupBy("request_id").agg(F.count(F.lit(1)).alias("readings"))
    summary = books.join(counts, "request_id", "left").select(
        "request_id", wb.outcome(books).alias("outcome"),
        F.coalesce(F.col("readings"), F.lit(0)).cast("bigint").alias("readings"),
        "bad_row", "bad_col")
    return ChannelIntake(normalised, readings, summary), books


def workbook_intake(spark: SparkSession, base: str) -> DataFrame:
    """Check, read, normalise and publish every uploaded workbook; status per upload."""
    ctx = Intake(spark, base)
    folder = run_folder(spark, "workbook_intake")
    chan, _ = workbook_channel(ctx)
    (chan.summary.where(F.col("outcome") != F.lit("ok"))
     .write.parquet(f"{folder}/rejected_files"))
    write_drops(chan.readings.withColumn("measure", norm.measure_of(F.col("flag"))), folder, "workbook")
    log = publish(ctx, chan.normalised, folder)
    status = env.publish_status(chan.summary, log)
    return status.select("request_id", "outcome", "readings", "published", "status")


# --- all channels ---------------------------------------------------------

def publish_status(spark: SparkSession, base: str) -> DataFrame:
    """Per submission of any channel: rows published and status."""
    ctx = Intake(spark, base)
    folder = run_folder(spark, "publish_status")
    form = form_channel(ctx)
    books, _ = workbook_channel(ctx)
    log = publish(ctx, ctx.normalised().unionByName(form.normalised).unionByName(books.normalised),
                  folder)
    reqs = ctx.requests.select("request_id", "channel")
    return env.publish_status(reqs, log).select("request_id", "channel", "published", "status")


def all_channels_to_serving(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """JSON, form and workbook requests together into the serving tables of ``target``, by default new ones."""
    ctx = Intake(spark, base)
    form = form_channel(ctx)
    books, _ = workbook_channel(ctx)
    settled = f"{run_folder(spark, 'all_channels_to_serving')}/settled"
    normalised, unstored = zip(*(settle(ctx, channel, readings, settled) for channel, readings in (
        ("json", ctx.json_readings), ("form", form.readings), ("workbook", books.readings))))
    rejects = reduce(DataFrame.unionByName, [
        *(rows.drop("received_at") for rows in unstored),
        whole_submissions("form", form.summary.where(F.col("readings") == 0), F.lit("no_readings")),
        whole_submissions("workbook", books.summary.where(F.col("outcome") != F.lit("ok")), F.col("outcome"))])
    load = load_serving(ctx, "all_channels_to_serving", reduce(DataFrame.unionByName, normalised), rejects, target=target)
    remove_folder(spark, settled)
    return load.final("from_requests", "requests")


def whole_submissions(channel: str, submissions: DataFrame, reason: Column) -> DataFrame:
    """Rejects of submissions that gave no reading at all."""
    return submissions.select(F.lit(channel).alias("channel"), "request_id",
                              F.lit(None).cast("int").alias("seq"), reason.alias("reason"))
