"""Normalisation of submitted readings, one handler per measure.

A request's measure flag picks the handler (ignoring case, untrimmed):

* power (``CurkWhRec``): readings with a missing account or time, or a NaN or
  infinite value, are dropped; the rest are summed per (request, account,
  sample-time text), each value first rounded to 6 decimals and a missing
  value counting 0.  The group takes the tag of its lowest-``seq`` reading
  (the tag is not a grouping key).  Only then is the account replaced by its
  station, so two accounts of one station stay two rows.
* steam (``TotalVaporFlow``): readings pass through unchanged, a missing value
  becoming 0.

Other flags give no rows.  Handlers are plain ``DataFrame -> DataFrame``
transforms registered by flag, so a further measure plugs in without touching
the others (see :func:`normalise`).

Input is the canonical readings frame (see :mod:`kwhflow.sources.requests`);
output columns are :data:`NORMALISED_COLUMNS`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwhflow.functions.numbers import is_finite, to_stored

NORMALISED_COLUMNS = ("request_id", "received_at", "seq", "measure", "period",
                      "id", "tag", "sample_time", "value")

Handler = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class MeasureHandler:
    """A measure's name and its transform ``(readings, id_map) -> normalised``."""

    measure: str
    transform: Handler


def power_usable(readings: DataFrame) -> Column:
    """Power readings that take part in the sum."""
    value = F.col("value")
    return (F.col("meter_id").isNotNull() & F.col("sample_time").isNotNull()
            & (value.isNull() | is_finite(value)))


def total(value: Column) -> Column:
    """The sum of values, each rounded to 6 decimals and a missing one counting 0.

    Values beyond the stored type have no decimals that rounding could change; they are added as doubles.
    """
    submitted = F.coalesce(value, F.lit(0.0))
    exact = to_stored(submitted)
    return (F.coalesce(F.sum(exact).cast("double"), F.lit(0.0))
            + F.coalesce(F.sum(F.when(exact.isNull(), submitted)), F.lit(0.0)))


def power_sum(readings: DataFrame, also: Mapping[str, Column] | None = None) -> DataFrame:
    """Sum power readings per (request, account, sample-time text).

    Columns: request_id, received_at, period, seq (lowest in the group),
    account_id, sample_time, tag (of that lowest seq), value (double),
    readings (rows in the group), and the aggregates ``also`` by their names.
    The aggregate is partial, so a very hot group is combined map-side before
    it is shuffled.
    """
    also = also or {}
    usable = readings.where(power_usable(readings))
    grouped = usable.groupBy("request_id", "received_at", "period", "meter_id", "sample_time").agg(
        F.min("seq").alias("seq"),
        F.min_by("tag", "seq").alias("tag"),
        total(F.col("value")).alias("value"),
        F.count(F.lit(1)).alias("readings"),
        *(column.alias(name) for name, column in also.items()),
    )
    return grouped.select(
        "request_id", "received_at", "period",
        F.col("seq").cast("int").alias("seq"),
        F.col("meter_id").alias("account_id"),
        "sample_time", "tag",
        F.col("value").cast("double").alias("value"),
        "readings", *(f"`{name}`" for name in also),
    )


def station_lookup(sums: DataFrame, id_map: DataFrame) -> DataFrame:
    """Add ``station_id``: the account's station, null when the map lacks it.

    Accounts compare exactly.
    """
    return sums.join(id_map.select("account_id", "station_id"), "account_id", "left")


def mapped_rows(sums: DataFrame) -> DataFrame:
    """Power sums with their stations as normalised rows."""
    return sums.select(
        "request_id", "received_at", "seq", F.lit("power").alias("measure"), "period",
        F.col("station_id").alias("id"), "tag", "sample_time", "value",
    )


def power_handler(readings: DataFrame, id_map: DataFrame) -> DataFrame:
    return mapped_rows(station_lookup(power_sum(readings), id_map))


def passthrough(measure: str) -> Handler:
    """Handler that copies each reading, a missing value becoming 0."""

    def handler(readings: DataFrame, id_map: DataFrame) -> DataFrame:
        return readings.select(
            "request_id", "received_at", F.col("seq").cast("int").alias("seq"),
            F.lit(measure).alias("measure"), "period",
            F.col("meter_id").alias("id"), "tag", "sample_time",
            F.coalesce(F.col("value"), F.lit(0.0)).alias("value"),
        )

    return handler


steam_handler = passthrough("steam")

# Measure flag (lower case) -> handler.
DEFAULT_HANDLERS: Mapping[str, MeasureHandler] = {
    "curkwhrec": MeasureHandler("power", power_handler),
    "totalvaporflow": MeasureHandler("steam", steam_handler),
}


def with_handler(flag: str, handler: MeasureHandler,
                 handlers: Mapping[str, MeasureHandler] | None = None) -> dict[str, MeasureHandler]:
    """A handler table with one more measure, chosen by ``flag`` ignoring case."""
    table = dict(DEFAULT_HANDLERS if handlers is None else handlers)
    table[flag.lower()] = handler
    return table


def measure_of(flag: Column, handlers: Mapping[str, MeasureHandler] | None = None) -> Column:
    """Measure name for a flag; null for flags no handler knows."""
    table = DEFAULT_HANDLERS if handlers is None else handlers
    lowered = F.lower(flag)
    expr = None
    for key, h in table.items():
        cond = lowered == F.lit(key)
        expr = F.when(cond, F.lit(h.measure)) if expr is None else expr.when(cond, F.lit(h.measure))
    return expr.otherwise(F.lit(None).cast("string"))


def normalise(readings: DataFrame, id_map: DataFrame,
              handlers: Mapping[str, MeasureHandler] | None = None) -> DataFrame:
    """Run every registered handler on its readings and union the results."""
    table = DEFAULT_HANDLERS if handlers is None else handlers
    tagged = readings.withColumn("measure", measure_of(F.col("flag"), table))
    parts = [h.transform(tagged.where(F.col("measure") == F.lit(h.measure)), id_map)
             .select(*NORMALISED_COLUMNS)
             for h in table.values()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
