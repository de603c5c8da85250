"""Checks of stored readings: channels that disagree, values out of line, and sums over different units."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kwhflow.functions.units import UNIT_OF_TAG, unit_of
from kwhflow.operators import normalise as norm
from kwhflow.operators.serving import routed, serving_candidates, with_stored_fields

KEYS = ["period", "row_key"]
SERIES = ["period", "measure_point_id", "measure_tag"]
# What orders the writes of a key, as in the serving table: the version, then the stored fields.
WRITE = ["version", "measure_point_id", "sample_time", "measure_tag", "value1"]


def channel_disagreements(channels: Mapping[str, DataFrame]) -> DataFrame:
    """Keys for which several channels have a value and not all the same; one column of values per channel.

    ``channels`` holds the normalised rows of each. The last write of a channel is its value;
    ``stored_from`` is the channel that wrote last of all. Each key is reduced before it is shuffled.
    """
    name = F.col("channel")
    candidates = reduce(DataFrame.unionByName, (
        serving_candidates(rows).withColumn("channel", F.lit(channel)) for channel, rows in channels.items()))
    last = candidates.groupBy(*KEYS).agg(*(
        F.max(F.when(name == F.lit(channel), F.struct(*WRITE, "channel"))).alias(channel) for channel in channels))
    values = [F.col(channel)["value1"] for channel in channels]
    return last.where(F.least(*values) < F.greatest(*values)).select(
        *KEYS, *(value.cast("double").alias(f"{channel}_value1") for channel, value in zip(channels, values)),
        F.greatest(*channels)["channel"].alias("stored_from"))


def implausible_values(stored: DataFrame, times: int = 100) -> DataFrame:
    """Rows whose value is more than ``times`` the median of their station, tag and period, signs aside.

    ``usual_value1`` is that median, the row itself included. All arithmetic is in decimals, so a value of exactly
    ``times`` the median never counts. A series has one row per sample time, which bounds it by the
    calendar, and its rows stream through the windows of one shuffle.
    """
    series = Window.partitionBy(*SERIES)
    ranked = stored.where(F.col("value1").isNotNull()).select(
        "*", (2 * F.row_number().over(series.orderBy("value1"))).alias("twice_rank"),
        F.count(F.lit(1)).over(series).alias("rows"))

    def middle(first: int) -> Column:
        """The value whose doubled rank is ``rows + first`` or one more; there is exactly one."""
        past = F.col("twice_rank") - F.col("rows")
        return F.max(F.when(past.isin(first, first + 1), F.col("value1"))).over(series)

    both = ranked.withColumn("both", middle(0) + middle(1))
    return both.where(2 * F.abs("value1") > times * F.abs("both")).withColumn(
        "usual_value1", (F.col("both") / 2).cast("double")).drop("twice_rank", "rows", "both")


def mixed_unit_sums(readings: DataFrame, id_map: DataFrame) -> DataFrame:
    """Stored power sums that hold readings of another unit than the sum's: how many, and their part of the value.

    A reading without a unit counts as another. Sums that a later write replaced are left out. The part of
    each other unit is added up along with the sum itself, so the readings are read and shuffled once.
    """
    measured = readings.withColumn("measure", norm.measure_of(F.col("flag")))
    units = sorted(set(UNIT_OF_TAG.values()))

    def others(unit: str) -> Column:
        other = ~unit_of(F.col("tag")).eqNullSafe(F.lit(unit))
        return F.struct(F.count_if(other).alias("readings"), norm.total(F.when(other, F.col("value"))).alias("value"))

    sums = norm.power_sum(measured.where(F.col("measure") == F.lit("power")), {unit: others(unit) for unit in units})
    own = unit_of(F.col("tag"))
    power = norm.station_lookup(sums, id_map).withColumn("id", F.col("station_id")).withColumn(
        "others", F.coalesce(*(F.when(own == F.lit(unit), F.col(f"`{unit}`")) for unit in units)))
    rest = norm.normalise(readings, id_map, {
        flag: handler for flag, handler in norm.DEFAULT_HANDLERS.items() if handler.measure != "power"})
    fields = ["request_id", "received_at", "seq", "period", "id", "tag", "sample_time", "value"]
    rows = power.select(*fields, "others").unionByName(rest.select(*fields), allowMissingColumns=True)
    version = F.struct(F.col("received_at").alias("t"), F.col("request_id").alias("a"), F.col("seq").alias("b"))
    complete = with_stored_fields(routed(rows)).where("complete").withColumn("version", version)
    last = complete.groupBy(*KEYS).agg(F.max(F.struct(*WRITE, "unit", "others")).alias("last"))
    return last.where(F.col("last.others.readings") > 0).select(
        *KEYS, F.col("last.version.a").alias("request_id"), "last.unit", F.col("last.value1").cast("double").alias("value1"),
        F.col("last.others.readings").alias("other_readings"), F.col("last.others.value").alias("other_value"))
