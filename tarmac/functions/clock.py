"""Clock-time expressions for ``HHMM`` text such as ``0059``, ``945`` or ``2400``.

Clock columns arrive as text: sometimes unpadded, empty, padded with blanks,
or ``2400`` for midnight. These helpers are built-in column expressions, so
they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper edges of the scheduled-departure hour buckets, as the cleaning job
# defines them: 0, then minute 59 of every hour, then 2400 for midnight.
HOUR_BUCKET_SPLITS = [0.0] + [float(h * 100 + 59) for h in range(24)] + [2400.0]

NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

DAYPART_MORNING = "morning"
DAYPART_AFTERNOON = "afternoon"
DAYPART_NIGHT = "night"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_number(c: str | Column) -> Column:
    """Clock text as a number after trimming blanks; empty or non-numeric text is null."""
    text = F.trim(_col(c))
    # The cast alone also takes "945f" and "NaN".
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def strict_clock_value(c: str | Column) -> Column:
    """Clock text of one to four digits with minutes below 60 and value at most 2400, else null."""
    text = F.trim(_col(c))
    value = text.try_cast("int")
    valid = text.rlike(r"^[0-9]{1,4}\z") & (value <= 2400) & (value % 100 < 60)
    return F.when(valid, value)


def clock_hour(c: str | Column) -> Column:
    """Hour of a strict clock value; 2400 is hour 0."""
    value = strict_clock_value(c)
    return (F.floor(value / 100) % 24).cast("int")


def clock_minute(c: str | Column) -> Column:
    """Minute of the day of a strict clock value; 2400 is minute 1440, the end of the day."""
    value = strict_clock_value(c)
    return (F.floor(value / 100) * 60 + value % 100).cast("int")


def format_clock(c: str | Column) -> Column:
    """``HHMM`` (one to four digits) rewritten as ``HH:MM``; 945 gives ``09:45``."""
    value = strict_clock_value(c)
    padded = F.lpad(F.trim(_col(c)), 4, "0")
    return F.when(value.isNotNull(), F.concat(F.substring(padded, 1, 2), F.lit(":"), F.substring(padded, 3, 2)))


def daypart(number: str | Column) -> Column:
    """Part of the day of a numeric clock value: morning below 1200, afternoon below 1700, else night.

    There is no ``otherwise`` branch for nulls: a missing clock stays missing.
    """
    v = _col(number)
    return (
        F.when(v < 1200, F.lit(DAYPART_MORNING))
        .when(v < 1700, F.lit(DAYPART_AFTERNOON))
        .when(v.isNotNull(), F.lit(DAYPART_NIGHT))
    )


def departure_hour(number: str | Column) -> Column:
    """True hour of a numeric clock value: v div 100, 2400 as 0; null for invalid minutes or values."""
    v = _col(number)
    valid = (v >= 0) & (v <= 2400) & (v % 100 < 60)
    return F.when(valid, (F.floor(v / 100) % 24).cast("int"))


def in_bucket_range(number: str | Column) -> Column:
    """The value when it lies inside the hour-bucket splits, else null (the bucketizer rejects others)."""
    v = _col(number)
    return F.when((v >= HOUR_BUCKET_SPLITS[0]) & (v <= HOUR_BUCKET_SPLITS[-1]), v)
