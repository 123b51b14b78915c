"""Cleaning and conforming of the two raw trip feeds.

The flow, per feed branch and then on the union:

1. conform the feed to the 30 shared columns (names, types, calendar),
2. drop rows with a NULL pickup or drop-off borough (neither clean nor rejected),
3. append the branches (bag union, duplicates kept),
4. cut the clock texts to eight characters and compute the signed duration,
5. route rows whose duration is zero or cannot be computed to the rejects.

Every step is a narrow projection or filter: the whole flow runs without a
shuffle, one task per input split, so it scales with the number of splits.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import calendar as cal
from tripmart.functions import clock
from tripmart.functions.text import code_text, normalize_flag
from tripmart.schemas import CLEAN_COLUMNS, CONFORMED_COLUMNS

GREEN = "green"
YELLOW = "yellow"

# Routing outcome of a feed row.
DROPPED = "dropped"
REJECTED = "rejected"
CLEAN = "clean"

_MONEY_GREEN = [
    "Trip_distance",
    "Fare_amount",
    "Extra",
    "MTA_tax",
    "Tip_amount",
    "Tolls_amount",
    "Improvement_surcharge",
    "Total_amount",
]


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drops the named columns (names that are absent are ignored)."""
    return df.drop(*names)


def retype_columns(df: DataFrame, spec: dict[str, tuple[str, str]]) -> DataFrame:
    """Renames and casts by specification, keeping only the specified columns.

    ``spec`` maps each output name to (source column, Spark SQL type).
    """
    return df.select(*[F.col(src).cast(dtype).alias(out) for out, (src, dtype) in spec.items()])


def align_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Puts a branch into the shared column order and drops every other column."""
    return df.select(*names)


def add_calendar(df: DataFrame, date_col: str = "Date") -> DataFrame:
    """Adds the emitted calendar columns computed from ``date_col``."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "FiscalYear": cal.fiscal_year(d),
            "FiscalQuarter": cal.fiscal_quarter(d),
            "FiscalMonthNumber": cal.month_number(d),
            "DayOfWeek": cal.day_of_week(d),
            "DayName": cal.day_name(d),
            "FiscalMonthName": cal.month_name(d),
            "DayOfMonthNumber": cal.day_of_month(d),
        }
    )


def conform_green(raw: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Green feed to the 30 conformed columns, calendar computed from ``Date``.

    ``extra`` columns (name to expression over the raw feed) are carried after them.
    """
    c = F.col
    cols: dict[str, Column] = {
        "PU_time": c("pickup_datetime"),
        "DO_time": c("dropoff_datetime"),
        "Store_and_fwd_flag": normalize_flag(c("Store_and_fwd_flag")),
        "Passenger_count": c("Passenger_count").cast("int"),
    }
    for m in _MONEY_GREEN:
        cols[m] = c(m).cast("double")
    cols.update(
        {
            "Payment_type": code_text(c("Payment_type")),
            "Trip_type": code_text(c("Trip_type")),
            "TaxiColor": c("TaxiColor"),
            "Date": c("Date"),
            "PU_location_ID": code_text(c("PULocationID")),
            "PU_borough": c("pickup_Borough"),
            "PU_zone": c("pickup_Zone"),
            "DO_location_ID": code_text(c("DOLocationID")),
            "DO_borough": c("dropoff_Borough"),
            "DO_zone": c("dropoff_Zone"),
        }
    )
    cols["VendorID"] = c("vendorid").cast("int")
    extra = extra or {}
    conformed = add_calendar(raw.select(*[e.alias(n) for n, e in {**cols, **extra}.items()]), "Date")
    return align_columns(conformed, CONFORMED_COLUMNS + list(extra))


def conform_yellow(raw: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Yellow feed to the 30 conformed columns; its calendar columns pass through.

    ``extra`` columns (name to expression over the raw feed) are carried after them.
    """
    c = F.col
    cols: dict[str, Column] = {
        "PU_time": c("lpep_pickup_datetime"),
        "DO_time": c("lpep_dropoff_datetime"),
        "Store_and_fwd_flag": normalize_flag(c("store_and_fwd_flag")),
        "Passenger_count": c("passenger_count").cast("int"),
        "Trip_distance": c("trip_distance").cast("double"),
        "Fare_amount": c("fare_amount").cast("double"),
        "Extra": c("extra").cast("double"),
        "MTA_tax": c("mta_tax").cast("double"),
        "Tip_amount": c("tip_amount").cast("double"),
        "Tolls_amount": c("tolls_amount").cast("double"),
        "Improvement_surcharge": c("improvement_surcharge").cast("double"),
        "Total_amount": c("total_amount").cast("double"),
        "Payment_type": code_text(c("payment_type")),
        "Trip_type": code_text(c("trip_type")),
        "TaxiColor": c("TaxiColor"),
        "Date": c("Date"),
        "PU_location_ID": code_text(c("PULocationID")),
        "PU_borough": c("Borough_PU"),
        "PU_zone": c("Zone_PU"),
        "DO_location_ID": code_text(c("DOLocationID")),
        "DO_borough": c("Borough_DO"),
        "DO_zone": c("Zone_DO"),
        "FiscalYear": c("FiscalYear"),
        "FiscalQuarter": c("FiscalQuarter"),
        "FiscalMonthNumber": c("FiscalMonthNumber"),
        "DayOfWeek": c("DayOfWeek"),
        "DayName": c("DayName"),
        "FiscalMonthName": c("FiscalMonthName"),
        "DayOfMonthNumber": c("DayOfMonthNumber"),
        "VendorID": c("VendorID").cast("int"),
    }
    extra = extra or {}
    return align_columns(
        raw.select(*[e.alias(n) for n, e in {**cols, **extra}.items()]), CONFORMED_COLUMNS + list(extra)
    )


def has_boroughs(df: DataFrame) -> Column:
    """True when both the pickup and the drop-off borough are present."""
    return df["PU_borough"].isNotNull() & df["DO_borough"].isNotNull()


def require_boroughs(conformed: DataFrame) -> DataFrame:
    """Keeps rows with both boroughs; the others leave the flow entirely."""
    return conformed.where(F.col("PU_borough").isNotNull() & F.col("DO_borough").isNotNull())


def complete_zones(raw: DataFrame, zones: DataFrame, sides: list[tuple[str, str, str]]) -> DataFrame:
    """Fills NULL borough and zone texts of a raw feed from the zone lookup.

    ``sides`` names the (location id, borough, zone) columns of pickup and
    drop-off.  Text that is there stays.  ``zones`` has one row per location id.
    """
    for location, borough, zone in sides:
        found = zones.select(
            F.col("LocationID").alias("_location"), F.col("Borough").alias("_borough"), F.col("Zone").alias("_zone")
        )
        filled = raw.join(found, raw[location] == found["_location"], "left").withColumns(
            {borough: F.coalesce(borough, "_borough"), zone: F.coalesce(zone, "_zone")}
        )
        raw = filled.drop("_location", "_borough", "_zone")
    return raw


def append_feeds(head: DataFrame, tail: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    return head.unionByName(tail)


def normalize_times(conformed: DataFrame) -> DataFrame:
    """Adds ``time_PU``/``time_DO`` (clock text cut to eight characters) and drops the raw times."""
    return conformed.withColumns(
        {
            "time_PU": clock.truncate_time(F.col("PU_time")),
            "time_DO": clock.truncate_time(F.col("DO_time")),
        }
    ).drop("PU_time", "DO_time")


def add_duration(conformed: DataFrame, midnight: str = "signed") -> DataFrame:
    """Cuts clock texts and adds the trip duration in seconds and minutes.

    ``midnight="signed"`` keeps drop-off minus pickup as is, so a trip across
    midnight is negative; ``"wrap"`` folds it into 0-86399 seconds.  The raw
    clock columns are replaced by ``time_PU`` and ``time_DO``.
    """
    if midnight not in ("signed", "wrap"):
        raise ValueError(f"midnight must be 'signed' or 'wrap', not {midnight!r}")
    timed = normalize_times(conformed)
    secs = clock.duration_seconds(
        clock.seconds_of_day(F.col("time_PU")), clock.seconds_of_day(F.col("time_DO"))
    )
    if midnight == "wrap":
        secs = clock.wrapped_seconds(secs)
    out = timed.withColumn("durata_viaggio_secondi", secs).withColumn(
        "durata_viaggio_minuti", clock.duration_minutes(F.col("durata_viaggio_secondi"))
    )
    extra = [c for c in out.columns if c not in CLEAN_COLUMNS and c not in ("PU_time", "DO_time")]
    return out.select(*CLEAN_COLUMNS, *extra)


def is_clean(df: DataFrame) -> Column:
    """Routing predicate: the duration is known and not zero.

    A NULL duration is explicitly false, so every row goes to exactly one of
    the clean and reject outputs.
    """
    return F.coalesce(df["durata_viaggio_secondi"] != 0, F.lit(False))


def split_rejects(timed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two-way router: (clean, rejects)."""
    ok = is_clean(timed)
    return timed.where(ok), timed.where(~ok)


def conformed_feeds(
    green_raw: DataFrame,
    yellow_raw: DataFrame,
    with_feed: bool = False,
    extra: dict[str, tuple[Column, Column]] | None = None,
) -> DataFrame:
    """Both feeds conformed and appended, before the borough filter.

    With ``with_feed`` a ``feed`` column names the source table of each row.
    ``extra`` maps further output columns to their (green, yellow) expressions.
    """
    extra = extra or {}
    g = conform_green(green_raw, {n: e[0] for n, e in extra.items()})
    y = conform_yellow(yellow_raw, {n: e[1] for n, e in extra.items()})
    if with_feed:
        g = g.withColumn("feed", F.lit(GREEN))
        y = y.withColumn("feed", F.lit(YELLOW))
    return append_feeds(g, y)


def routed_trips(
    green_raw: DataFrame,
    yellow_raw: DataFrame,
    midnight: str = "signed",
    extra: dict[str, tuple[Column, Column]] | None = None,
) -> DataFrame:
    """Every feed row with its 32 clean columns, a ``feed`` tag and a ``status``.

    ``status`` is ``dropped`` (missing borough), ``rejected`` or ``clean``.
    This is the single-pass form used for row accounting.  ``extra`` carries
    feed columns the clean layout drops (see :func:`conformed_feeds`).
    """
    timed = add_duration(conformed_feeds(green_raw, yellow_raw, with_feed=True, extra=extra), midnight)
    status = (
        F.when(~has_boroughs(timed), F.lit(DROPPED))
        .when(is_clean(timed), F.lit(CLEAN))
        .otherwise(F.lit(REJECTED))
    )
    return timed.withColumn("status", status)


class CleaningResult(NamedTuple):
    clean: DataFrame
    rejects: DataFrame


def clean_trips(green_raw: DataFrame, yellow_raw: DataFrame, midnight: str = "signed") -> CleaningResult:
    """The whole cleaning flow: (clean trips, rejected trips), 32 columns each."""
    g = require_boroughs(conform_green(green_raw))
    y = require_boroughs(conform_yellow(yellow_raw))
    timed = add_duration(append_feeds(g, y), midnight)
    clean, rejects = split_rejects(timed)
    return CleaningResult(clean.select(*CLEAN_COLUMNS), rejects.select(*CLEAN_COLUMNS))


def cleaning_counts(routed: DataFrame) -> DataFrame:
    """Row accounting per feed from :func:`routed_trips` (or its stream).

    One row per feed: input, dropped, rejected and clean rows, where
    input = dropped + rejected + clean.  The aggregation is partial per task,
    so only one small row per feed and task is shuffled.
    """
    s = F.col("status")
    return routed.groupBy("feed").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count(F.when(s == DROPPED, 1)).alias("dropped_rows"),
        F.count(F.when(s == REJECTED, 1)).alias("rejected_rows"),
        F.count(F.when(s == CLEAN, 1)).alias("clean_rows"),
    )
