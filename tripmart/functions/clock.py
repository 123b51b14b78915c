"""Clock-time and duration functions.

Trip times arrive as text without a date (``HH:mm:ss`` in the green feed,
``HH:mm:ss.SSS`` in the yellow one).  They are cut to eight characters and
parsed as three base-10 numbers with no range check, so ``24:00:00`` is
86,400 seconds and ``7:05:09`` is 25,509.  Text that does not split on ``:``
into exactly three unsigned integers gives NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A parsable clock text: three unsigned base-10 integers separated by ':'.
CLOCK_PATTERN = r"^[0-9]+:[0-9]+:[0-9]+$"

SECONDS_PER_DAY = 86400

# Day parts by pickup or drop-off hour (inclusive ranges) and the label for
# any other hour, NULL included.
DAY_PARTS = [(0, 5, "Notte"), (6, 11, "Mattina"), (12, 17, "Pomeriggio"), (18, 23, "Sera")]
UNKNOWN_DAY_PART = "Sconosciuta"


def truncate_time(t: Column) -> Column:
    """First eight characters; fractions of a second are cut, not rounded."""
    return F.substring(t, 1, 8)


def _part(t: Column, i: int) -> Column:
    """The ``i``-th of the three ``:``-separated numbers (only used on valid text)."""
    if i == 0:
        piece = F.substring_index(t, ":", 1)
    elif i == 1:
        piece = F.substring_index(F.substring_index(t, ":", 2), ":", -1)
    else:
        piece = F.substring_index(t, ":", -1)
    return piece.try_cast("int")


def is_clock_text(t: Column) -> Column:
    """True when the text parses as a clock time; NULL for NULL text."""
    return t.rlike(CLOCK_PATTERN)


def seconds_of_day(t: Column) -> Column:
    """``h*3600 + m*60 + s`` of already truncated clock text, else NULL."""
    return F.when(is_clock_text(t), _part(t, 0) * 3600 + _part(t, 1) * 60 + _part(t, 2))


def clock_hour(t: Column) -> Column:
    """First number of a clock text (no range check), else NULL."""
    return F.when(is_clock_text(t), _part(t, 0))


def clock_minute(t: Column) -> Column:
    """Second number of a clock text (no range check), else NULL."""
    return F.when(is_clock_text(t), _part(t, 1))


def hour_minute(t: Column) -> tuple[Column, Column]:
    """Hour and minute of a clock text, taken from its numbers (no timestamp cast)."""
    return clock_hour(t), clock_minute(t)


def absolute_minutes(m: Column) -> Column:
    """Absolute value of a duration in minutes (the fact stores it this way)."""
    return F.abs(m)


def duration_seconds(pickup_seconds: Column, dropoff_seconds: Column) -> Column:
    """Drop-off minus pickup, signed: a trip across midnight is negative."""
    return (dropoff_seconds - pickup_seconds).cast("int")


def duration_minutes(seconds: Column) -> Column:
    """Seconds over 60, not rounded."""
    return seconds.cast("double") / 60.0


def wrapped_seconds(seconds: Column) -> Column:
    """Signed duration folded into 0-86399, so 23:50 to 00:10 is 1,200 s."""
    return F.pmod(seconds, F.lit(SECONDS_PER_DAY)).cast("int")


def day_part(h: Column) -> Column:
    """Day part label of an hour; any other hour and NULL are unknown."""
    labels = {hour: label for lo, hi, label in DAY_PARTS for hour in range(lo, hi + 1)}
    # A lookup names the hour once, so its text is parsed once.
    return F.coalesce(F.get(F.array(*[F.lit(labels.get(hour)) for hour in range(24)]), h), F.lit(UNKNOWN_DAY_PART))
