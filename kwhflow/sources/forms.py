"""Web form posts.

A form body is URL-encoded ``id=..&tag=..&time=..&value=..`` repeated per
reading.  The body is split into fields first and each name and text decoded
afterwards (``+`` is a space, ``%XX`` are UTF-8 bytes), so a decoded ``&`` or
``=`` stays inside its text.  Walking the fields in order, ``id``, ``tag`` and
``time`` set the current reading's field (a repeat overwrites) and ``value``
completes the reading; other names are ignored and fields after the last
``value`` are dropped.

Each post is one row, so the walk runs inside that row with Spark's
higher-order array functions: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwhflow.functions.numbers import lenient_number
from kwhflow.functions.times import day_floor

_READINGS = """
transform(
  sequence(1, size(value_at)),
  k -> named_struct(
    'position', k,
    'fields', slice(fields,
                    IF(k = 1, 1, value_at[k - 2] + 1),
                    value_at[k - 1] - IF(k = 1, 1, value_at[k - 2] + 1) + 1)))
"""


def _last(fields: str, name: str) -> str:
    return f"try_element_at(filter({fields}, f -> f.name = '{name}'), -1).text"


def scan_payloads(posts: DataFrame) -> DataFrame:
    """One row per completed reading of each post.

    Columns: request_id, position (1-based), id, tag, time_text, value_text.
    Unset fields are null; texts are kept verbatim after decoding.
    """
    fields = posts.select(
        "request_id",
        F.expr("""transform(split(payload, '&', -1), f -> named_struct(
                    'name', try_url_decode(substring_index(f, '=', 1)),
                    'text', IF(instr(f, '=') > 0, try_url_decode(substr(f, instr(f, '=') + 1)),
                               CAST(NULL AS STRING))))""").alias("fields"),
    )
    marked = fields.select(
        "request_id", "fields",
        F.expr("filter(sequence(1, size(fields)), i -> fields[i - 1].name = 'value')")
        .alias("value_at"),
    )
    grouped = marked.select(
        "request_id",
        F.expr(f"IF(size(value_at) = 0, array(), {_READINGS})").alias("readings"),
    )
    # explode_outer keeps Spark from inferring a non-empty filter that would
    # be pushed below the projections and re-evaluate the whole walk.
    one = (grouped.select("request_id", F.explode_outer("readings").alias("r"))
           .where(F.col("r").isNotNull()))
    return one.select(
        "request_id",
        F.col("r.position").cast("int").alias("position"),
        F.expr(_last("r.fields", "id")).alias("id"),
        F.expr(_last("r.fields", "tag")).alias("tag"),
        F.expr(_last("r.fields", "time")).alias("time_text"),
        F.expr("element_at(r.fields, -1).text").alias("value_text"),
    )


def form_readings(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Canonical readings of form posts.

    ``labels`` holds ``request_id, received_at, flag, period`` (decoded).
    The sample time is the midnight of the posted day and the value its
    leading number.
    """
    scanned = scan_payloads(posts)
    return scanned.join(labels, "request_id").select(
        "request_id", "received_at", F.col("position").alias("seq"), "flag", "period",
        F.col("id").alias("meter_id"), "tag",
        day_floor(F.col("time_text")).alias("sample_time"),
        lenient_number(F.col("value_text")).alias("value"),
    )
