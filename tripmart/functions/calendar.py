"""Calendar attributes of a date column.

Every function maps a ``DateType`` column to a column and is built from
JVM-side expressions only, so it stays inside whole-stage code generation.
No value depends on the session time zone: a ``DateType`` has no zone and the
formatting functions render it as the same calendar day in any zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names, Sunday first (the order of ``dayofweek``: 1 = Sunday).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
# English month names, January first.
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]


def _names(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def fiscal_year(d: Column) -> Column:
    """Calendar year; the fiscal year has no offset."""
    return F.year(d)


def fiscal_quarter(d: Column) -> Column:
    """Quarter 1-4."""
    return F.quarter(d)


def month_number(d: Column) -> Column:
    """Month 1-12."""
    return F.month(d)


def month_of_quarter(d: Column) -> Column:
    """Month within its quarter, 1-3."""
    return ((F.month(d) - 1) % 3 + 1).cast("int")


def week_of_year(d: Column) -> Column:
    """Week number where weeks start on Sunday and week 1 holds 1 January.

    The range is 1-54.  This is not the ISO week: 2000-12-31 is week 54.
    """
    first_dow = F.dayofweek(F.trunc(d, "year"))  # 1 = Sunday
    return (F.floor((F.dayofyear(d) + first_dow - 2) / 7) + 1).cast("int")


def day_of_week(d: Column) -> Column:
    """0 = Sunday to 6 = Saturday."""
    return (F.dayofweek(d) - 1).cast("int")


def day_name(d: Column) -> Column:
    """Full English day name, e.g. ``Saturday``.

    A lookup in a literal array: cheaper per row than a date formatter and
    independent of the session locale.
    """
    return F.when(d.isNotNull(), F.element_at(_names(DAY_NAMES), F.dayofweek(d)))


def month_name(d: Column) -> Column:
    """Full English month name, e.g. ``February``."""
    return F.when(d.isNotNull(), F.element_at(_names(MONTH_NAMES), F.month(d)))


def month_year_label(d: Column) -> Column:
    """Label such as ``Feb 2020``."""
    return F.date_format(d, "MMM yyyy")


def quarter_year_label(d: Column) -> Column:
    """Label such as ``Q1 2020``; NULL for a NULL date."""
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string"))


def day_of_month(d: Column) -> Column:
    """Day of month 1-31."""
    return F.dayofmonth(d)


def parse_date(s: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; text that is not a date gives NULL."""
    return s.try_cast("date")
