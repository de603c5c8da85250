"""Sample-time parsing and formatting.

Row keys order readings newest first with a reverse-time number: a large
constant minus the epoch seconds of the sample time.  Sample times arrive as
text; only ``yyyy-M-d H:m:s`` (unpadded fields allowed, anything after the
seconds ignored) forming a real date and time is valid.  The session zone is
UTC (see :mod:`kwhflow.session`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The constant the row key subtracts epoch seconds from.
REVERSE_BASE = 9999999999999

_SAMPLE_PREFIX = r"^(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})"

# Free-form day formats accepted from web forms, whole text only.
DAY_FORMATS = ("yyyy/M/d H:m", "yyyy/M/d", "yyyy-M-d", "yyyy-M-d H:m:s", "M/d/yyyy")


def parse_sample_time(text: Column) -> Column:
    """TIMESTAMP of a sample-time text, null when invalid.

    The prefix is plain enough for a cast, which takes a fraction of the time of a pattern.
    """
    prefix = F.regexp_extract(text, _SAMPLE_PREFIX, 1)
    return prefix.try_cast("timestamp")


def reverse_of(ts: Column) -> Column:
    """Reverse-time number of a parsed timestamp."""
    return (F.lit(REVERSE_BASE).cast("bigint") - F.unix_seconds(ts)).cast("bigint")


def reverse_epoch(text: Column) -> Column:
    return reverse_of(parse_sample_time(text))


def sample_month(text: Column) -> Column:
    """'yyyy-MM' of the parsed sample time; the partition of a stored row."""
    return F.date_format(parse_sample_time(text), "yyyy-MM")


def format_sample_time(ts: Column) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` text; fractions are dropped."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def day_floor(text: Column) -> Column:
    """Midnight of the day a free-form form time names, as text.

    The clock part is dropped and no zone applies, for day and month requests
    alike.  Unparseable text gives null.
    """
    parsed = F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in DAY_FORMATS])
    return F.concat(F.date_format(parsed, "yyyy-MM-dd"), F.lit(" 00:00:00"))
