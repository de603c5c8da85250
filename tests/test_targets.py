"""Jobs that write into a lasting folder, and the rejects of loads from every channel."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kwhflow.operators.serving import serving_candidates
from kwhflow.plans import intake_jobs, topic_jobs
from kwhflow.plans.context import Intake


def rows(frame):
    return sorted(map(str, frame.collect()))


def test_stopped_stream_goes_on_in_its_folder(spark, sf0001, tmp_path):
    target = f"{tmp_path}/stream"
    first = rows(topic_jobs.stream_resume(spark, sf0001, target))
    batches = spark.read.parquet(f"{target}/ledger").select("batch_id").distinct().count()
    assert rows(topic_jobs.stream_resume(spark, sf0001, target)) == first
    assert spark.read.parquet(f"{target}/ledger").select("batch_id").distinct().count() == batches


def test_readers_follow_the_newest_complete_rebuild(spark, sf0001, tmp_path):
    target = f"{tmp_path}/rebuilt"
    first = rows(topic_jobs.serving_rebuild_from_topic(spark, sf0001, target))
    old = topic_jobs.current_tables(spark, target).folder
    assert rows(topic_jobs.serving_rebuild_from_topic(spark, sf0001, target)) == first
    assert topic_jobs.current_tables(spark, target).folder > old


@pytest.fixture(scope="module")
def rejects(spark, sf0001, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("all"))
    intake_jobs.all_channels_to_serving(spark, sf0001, target)
    return spark.read.parquet(f"{target}/loads/*/rejects").cache()


@pytest.mark.parametrize("channel", ["form", "workbook"])
def test_each_request_is_loaded_or_all_its_readings_are_rejected(spark, sf0001, rejects, channel):
    ctx = Intake(spark, sf0001)
    intake = intake_jobs.form_channel(ctx) if channel == "form" else intake_jobs.workbook_channel(ctx)[0]
    mine = rejects.where(F.col("channel") == channel)
    passed = intake.readings.join(mine, ["request_id", "seq"], "left_anti").select("request_id").distinct()
    assert rows(passed) == rows(serving_candidates(intake.normalised).select("request_id").distinct())
    assert mine.where("seq is not null").groupBy("request_id", "seq").count().where("count > 1").isEmpty()


def test_posts_without_readings_are_rejected_whole(spark, sf0001, rejects):
    empty = intake_jobs.form_channel(Intake(spark, sf0001)).summary.where("readings = 0").select("request_id")
    assert rows(rejects.where("reason = 'no_readings'").select("request_id")) == rows(empty)
