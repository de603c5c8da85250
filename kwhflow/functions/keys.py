"""Serving row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kwhflow.functions.times import reverse_epoch


def row_key_of(id_col: Column, tag: Column, reverse: Column) -> Column:
    """``id|tag|reverse``; null when any part is null (``concat``, not ``concat_ws``)."""
    return F.concat(id_col, F.lit("|"), tag, F.lit("|"), reverse.cast("string"))


def row_key(id_col: Column, tag: Column, sample_time: Column) -> Column:
    return row_key_of(id_col, tag, reverse_epoch(sample_time))


def reverse_of_key(key: Column) -> Column:
    """The reverse-time number in the last field of a row key."""
    return F.substring_index(key, "|", -1).try_cast("bigint")
