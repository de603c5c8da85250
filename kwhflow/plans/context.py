"""Shared inputs of the intake jobs.

``Intake`` opens the stored tables of one data folder and builds the frames
most jobs start from (JSON readings, the id map, normalised rows).  Every
frame is a lazy plan; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhflow import tables
from kwhflow.operators import normalise as norm
from kwhflow.session import prepare
from kwhflow.sources import id_map as idm
from kwhflow.sources.requests import json_readings


class Intake:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = prepare(spark)
        self.base = base

    def table(self, name: str) -> DataFrame:
        return tables.read(self.spark, self.base, name)

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("meter_requests")

    @cached_property
    def json_readings(self) -> DataFrame:
        """Distinct readings of JSON requests in canonical form."""
        return json_readings(self.requests, self.table("meter_readings"))

    @cached_property
    def id_map(self) -> DataFrame:
        return idm.id_map(self.table("station_map_docs"))

    def normalised(self, handlers: Mapping[str, norm.MeasureHandler] | None = None) -> DataFrame:
        """Normalised rows of all JSON requests."""
        return norm.normalise(self.json_readings, self.id_map, handlers)

    def power_readings(self) -> DataFrame:
        """JSON readings of power requests."""
        return self.json_readings.where(
            norm.measure_of(F.col("flag")) == F.lit("power"))

    def power_sums(self) -> DataFrame:
        return norm.power_sum(self.power_readings())

    def arrival(self) -> DataFrame:
        """request_id and received_at of every request (arrival order)."""
        return self.requests.select("request_id", "received_at")
