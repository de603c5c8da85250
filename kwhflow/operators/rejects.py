"""Why a submitted reading is not stored.

Each reading gets the first reason that applies:

1. ``unknown_measure`` -- no handler for the request's flag
2. ``null_id`` / 3. ``null_time`` -- missing meter or sample time
4. ``bad_value`` -- NaN or infinite value
5. ``unrouted_period`` -- period not exactly 'day' or 'month'

After these, a power reading is judged by the summed group it joined (its
station, the group's tag) and a steam reading by itself:

6. ``bad_time`` -- sample time not valid
7. ``unmapped`` -- power account without a station
8. ``no_unit`` -- tag without a unit

Readings that pass every check are stored (or overwritten by a later write)
and are not reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwhflow.functions.labels import is_routed
from kwhflow.functions.numbers import is_finite, to_stored
from kwhflow.functions.times import parse_sample_time
from kwhflow.functions.units import unit_of

REASONS = ("unknown_measure", "null_id", "null_time", "bad_value", "unrouted_period",
           "bad_time", "unmapped", "no_unit", "too_large")


def _own_reason() -> Column:
    """The reason that a reading shows by itself; a power reading's late reasons come from its group."""
    value = F.col("value")
    early = (F.when(F.col("measure").isNull(), F.lit("unknown_measure"))
             .when(F.col("meter_id").isNull(), F.lit("null_id"))
             .when(F.col("sample_time").isNull(), F.lit("null_time"))
             .when(value.isNotNull() & ~is_finite(value), F.lit("bad_value"))
             .when(~is_routed(F.col("period")), F.lit("unrouted_period")))
    return F.coalesce(early, F.when(F.col("measure") != F.lit("power"), _late(F.col("tag"), F.coalesce(value, F.lit(0.0)), F.lit(False))))


def _staged(readings: DataFrame) -> DataFrame:
    return readings.select("request_id", "received_at", "seq", "measure", "meter_id", "sample_time",
                           _own_reason().alias("own_reason"))


def _failed(power_groups: DataFrame) -> DataFrame:
    """The power groups that are not stored, with the reason."""
    return power_groups.select(
        "request_id", F.col("account_id").alias("meter_id"), "sample_time",
        _late(F.col("tag"), F.col("value"), F.col("station_id").isNull()).alias("group_reason"),
    ).where(F.col("group_reason").isNotNull())


def reading_reasons(readings: DataFrame, power_groups: DataFrame) -> DataFrame:
    """Every reading with its reject ``reason`` (null when it passes).

    ``readings`` is the canonical readings frame with a ``measure`` column;
    ``power_groups`` is the station-mapped power sum (``request_id,
    account_id, sample_time, tag, station_id``).
    """
    # Groups that pass give no reason, so only those that fail are joined.
    return _staged(readings).join(_failed(power_groups), ["request_id", "meter_id", "sample_time"], "left").select(
        "request_id", "received_at", "seq", "measure",
        F.coalesce(F.col("own_reason"), F.when(F.col("measure") == F.lit("power"), F.col("group_reason"))).alias("reason"))


def rejected_readings(readings: DataFrame, power_groups: DataFrame) -> DataFrame:
    """The readings that :func:`reading_reasons` gives a reason, without those that pass.

    Only power readings without a reason of their own need their group, so no others are shuffled.
    """
    staged, columns = _staged(readings), ["request_id", "received_at", "seq", "measure"]
    grouped = staged.where(F.col("own_reason").isNull() & (F.col("measure") == F.lit("power")))
    return staged.where(F.col("own_reason").isNotNull()).select(*columns, F.col("own_reason").alias("reason")).unionByName(
        grouped.join(_failed(power_groups), ["request_id", "meter_id", "sample_time"])
        .select(*columns, F.col("group_reason").alias("reason")))


def _late(tag: Column, written: Column, unmapped: Column) -> Column:
    """The first reason against a row that would be written, null if there is none."""
    return (F.when(parse_sample_time(F.col("sample_time")).isNull(), F.lit("bad_time"))
            .when(unmapped, F.lit("unmapped"))
            .when(unit_of(tag).isNull(), F.lit("no_unit"))
            .when(to_stored(written).isNull(), F.lit("too_large")))


def dropped_by_normaliser(readings: DataFrame) -> DataFrame:
    """Readings that produce no normalised row, with the reason.

    ``readings`` carries a ``measure`` column.  Unknown measures drop every
    reading; power drops readings without account or time, or with a NaN or
    infinite value.  Steam and other pass-through measures drop nothing.
    """
    value = F.col("value")
    power = F.col("measure") == F.lit("power")
    reason = (F.when(F.col("measure").isNull(), F.lit("unknown_measure"))
              .when(power & F.col("meter_id").isNull(), F.lit("null_id"))
              .when(power & F.col("sample_time").isNull(), F.lit("null_time"))
              .when(power & value.isNotNull() & ~is_finite(value), F.lit("bad_value")))
    return readings.withColumn("reason", reason).where(F.col("reason").isNotNull())
