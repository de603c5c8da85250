"""Measure flags and period labels.

JSON requests carry a measure flag (matched ignoring case, untrimmed) and a
period (exact).  Forms and uploads carry display labels, decoded here to the
same flag and period.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POWER_FLAG = "CurkWhRec"
STEAM_FLAG = "TotalVaporFlow"
PERIODS = ("day", "month")

# Form and upload labels -> request flag / period.
FLAG_LABELS = {"POWER": POWER_FLAG, "电量": POWER_FLAG, "STEAM": STEAM_FLAG, "蒸汽": STEAM_FLAG}
PERIOD_LABELS = {"DAY": "day", "日": "day", "MONTH": "month", "月": "month"}


def _lookup(col: Column, table: dict[str, str]) -> Column:
    expr = None
    for k, v in table.items():
        expr = F.when(col == F.lit(k), F.lit(v)) if expr is None else expr.when(col == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(None).cast("string"))


def decode_flag(label: Column) -> Column:
    return _lookup(label, FLAG_LABELS)


def decode_period(label: Column) -> Column:
    return _lookup(label, PERIOD_LABELS)


def is_routed(period: Column) -> Column:
    """Only the exact periods 'day' and 'month' reach the serving tables."""
    return F.coalesce(period.isin(*PERIODS), F.lit(False))
