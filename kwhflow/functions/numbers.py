"""Numeric helpers for submitted values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STORED_DECIMAL = "decimal(28,6)"

_LEADING_NUMBER = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)"


def is_finite(value: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return (value.isNotNull() & ~F.isnan(value)
            & (value != F.lit(float("inf"))) & (value != F.lit(float("-inf"))))


def to_stored(value: Column) -> Column:
    """Value rounded to 6 decimals as the stored fixed-point type.

    NaN, infinity and overflow become null instead of failing the job.
    """
    return F.when(is_finite(value), value).try_cast(STORED_DECIMAL)


def lenient_number(text: Column) -> Column:
    """Leading numeric prefix of a text ('12.5kWh' is 12.5); 0.0 without one."""
    prefix = F.regexp_extract(text, _LEADING_NUMBER, 1)
    return F.coalesce(F.nullif(prefix, F.lit("")).try_cast("double"), F.lit(0.0))


def number_text(text: Column) -> Column:
    """A message's value text as a double: 0.0 when absent, null when not a number."""
    return F.when(text.isNull(), F.lit(0.0)).otherwise(text.try_cast("double"))
