"""Loads that store their readings and power sums work these out once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from kwhflow.plans import intake_jobs, serving_jobs


@pytest.mark.parametrize("job, channels", [
    (serving_jobs.incremental_serving_load, 1),
    (serving_jobs.load_rollback, 1),
    (intake_jobs.all_channels_to_serving, 3),
])
def test_the_sums_of_a_channel_are_stored_once_and_removed_after_the_load(spark, sf0001, monkeypatch, job, channels):
    parquet, paths = DataFrameWriter.parquet, []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *args, **kwargs: paths.append(path) or parquet(
        self, path, *args, **kwargs))
    job(spark, sf0001)
    sums = [path for path in paths if path.endswith("/power_sums")]
    assert len(sums) == channels and not any(map(os.path.exists, sums))


def test_monthly_loads_leave_nothing_beside_their_target(spark, sf0001, tmp_path, monkeypatch):
    parquet, paths = DataFrameWriter.parquet, []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *args, **kwargs: paths.append(path) or parquet(
        self, path, *args, **kwargs))
    serving_jobs.load_rollback(spark, sf0001, str(tmp_path / "table"))
    beside = [path for path in paths if not path.startswith(str(tmp_path))]
    assert beside and not any(map(os.path.exists, beside))
