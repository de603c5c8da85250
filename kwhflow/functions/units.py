"""Measure tag to unit.

Only electricity tags carry a unit; every other tag (steam tags, unknown or
mis-cased tags) maps to null, which later keeps the row out of the serving
tables.  Matching is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Tag -> unit, as the serving tables store them ("kW·h" uses U+00B7).
UNIT_OF_TAG = {
    "GEN.CurkWhRec": "kW·h",
    "GEN.kWh": "kW·h",
    "GEN.CurkWhRecFee1": "kW·h",
    "GEN.CurkWhRecFee2": "kW·h",
    "GEN.CurkWhRecFee4": "kW·h",
    "GEN.P": "kW",
}


def unit_of(tag: Column, units: dict[str, str] | None = None) -> Column:
    """Unit of ``tag`` as a CASE expression (stays inside generated code)."""
    table = UNIT_OF_TAG if units is None else units
    expr = None
    for key, unit in table.items():
        expr = (F.when(tag == F.lit(key), F.lit(unit)) if expr is None
                else expr.when(tag == F.lit(key), F.lit(unit)))
    return expr.otherwise(F.lit(None).cast("string")) if expr is not None else F.lit(None).cast("string")


def unit_function_sql(name: str = "unit_of_tag", units: dict[str, str] | None = None) -> str:
    """DDL of a SQL function giving a tag's unit; Catalyst inlines it."""
    table = UNIT_OF_TAG if units is None else units
    branches = " ".join(
        f"WHEN '{k}' THEN '{v}'" for k, v in table.items()
    )
    return (f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(tag STRING) RETURNS STRING "
            f"RETURN CASE tag {branches} END")


def register_unit_function(spark: SparkSession, name: str = "unit_of_tag",
                           units: dict[str, str] | None = None) -> str:
    """Register the tag-to-unit mapping as a session SQL function."""
    spark.sql(unit_function_sql(name, units))
    return name
