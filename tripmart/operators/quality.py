"""Data-quality checks of the raw feeds.

Each check is one scan with partial aggregation; checks that report one row
per column or side compute all counters in a single aggregate and then unpivot
the one result row, so the feed is read once per check, not once per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import calendar as cal
from tripmart.functions.clock import is_clock_text, truncate_time
from tripmart.functions.text import normalize_flag, values_digest

# Components of the total amount in each feed.
GREEN_PARTS = ["Fare_amount", "Extra", "MTA_tax", "Tip_amount", "Tolls_amount", "Improvement_surcharge"]
YELLOW_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge"]

# Location columns of each side of each feed: (id, borough, zone).
ZONE_SIDES = {
    ("green", "pickup"): ("PULocationID", "pickup_Borough", "pickup_Zone"),
    ("green", "dropoff"): ("DOLocationID", "dropoff_Borough", "dropoff_Zone"),
    ("yellow", "pickup"): ("PULocationID", "Borough_PU", "Zone_PU"),
    ("yellow", "dropoff"): ("DOLocationID", "Borough_DO", "Zone_DO"),
}

# Clock-time columns of each feed.
TIME_COLUMNS = {
    "green": ("pickup_datetime", "dropoff_datetime"),
    "yellow": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
}

FLAG_COLUMNS = {"green": "Store_and_fwd_flag", "yellow": "store_and_fwd_flag"}
TOTAL_COLUMNS = {"green": "Total_amount", "yellow": "total_amount"}


def unpivot_counts(wide: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    """Turns one row of named counters into one row per counter."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    rest = [c for c in wide.columns if c not in names]
    return wide.selectExpr(f"stack({len(names)}, {pairs}) as (`{name_col}`, `{value_col}`)", *rest)


def amount_check(df: DataFrame, feed: str) -> DataFrame:
    """Rows whose total differs from the exact decimal sum of its parts."""
    parts = GREEN_PARTS if feed == "green" else YELLOW_PARTS
    total = F.col(TOTAL_COLUMNS[feed])
    s: Column = F.col(parts[0])
    for p in parts[1:]:
        s = s + F.col(p)
    if feed == "green":
        s = s + F.coalesce(F.col("Ehail_fee"), F.lit(0).cast("decimal(18,3)"))
    checked = total.isNotNull()
    for p in parts:
        checked = checked & F.col(p).isNotNull()
    return df.agg(
        F.count(F.when(checked, 1)).alias("checked_rows"),
        F.count(F.when(checked & (total != s), 1)).alias("mismatched_rows"),
        F.count(F.when(~checked, 1)).alias("unchecked_rows"),
    ).select(F.lit(feed).alias("feed"), "*")


def zone_sides(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Both sides of both feeds as (feed, side, location_id, borough, zone) rows."""
    out = None
    for (feed, side), (i, b, z) in ZONE_SIDES.items():
        src = green if feed == "green" else yellow
        part = src.select(
            F.lit(feed).alias("feed"),
            F.lit(side).alias("side"),
            F.col(i).cast("int").alias("location_id"),
            F.col(b).alias("borough"),
            F.col(z).alias("zone"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def zone_mismatches(sides: DataFrame, zones: DataFrame) -> DataFrame:
    """Sides whose location id is unknown or whose names differ from the lookup."""
    from tripmart.operators.dimensions import maybe_broadcast

    z = maybe_broadcast(
        zones.select(
            F.col("LocationID").alias("_id"), F.col("Borough").alias("_b"), F.col("Zone").alias("_z")
        )
    )
    joined = sides.join(z, sides["location_id"] == z["_id"], "left")
    bad = (
        z["_id"].isNull()
        | ~sides["borough"].eqNullSafe(z["_b"])
        | ~sides["zone"].eqNullSafe(z["_z"])
    )
    return (
        joined.where(bad)
        .groupBy("feed", "side", "location_id")
        .agg(F.count(F.lit(1)).alias("mismatched_rows"))
    )


def zone_name_variants(sides: DataFrame) -> DataFrame:
    """Location ids written with two or more (borough, zone) spellings."""
    pairs = (
        sides.where(F.col("location_id").isNotNull())
        .groupBy("location_id", "borough", "zone")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per = pairs.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("_n").cast("long").alias("rows")
    )
    return per.where(F.col("variants") >= 2)


def duplicate_rows(df: DataFrame, feed: str) -> DataFrame:
    """Exact duplicate accounting over all columns (NULL equals NULL).

    Rows are shuffled as SHA-256 digests of their values, not in full.
    """
    # Adding zero turns -0.0 into 0.0, which it equals.
    values = [(F.col(f"`{c}`") + F.lit(0.0) if t in ("double", "float") else F.col(f"`{c}`")).alias(c) for c, t in df.dtypes]
    groups = df.select(values_digest(values).alias("_digest")).groupBy("_digest").agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("groups_with_copies"),
    ).select(
        F.lit(feed).alias("feed"),
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        "groups_with_copies",
    )


def null_profile(df: DataFrame, feed: str) -> DataFrame:
    """NULL count of every column, one row per column."""
    counters = [F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(c) for c in df.columns]
    wide = df.agg(F.count(F.lit(1)).alias("total_rows"), *counters)
    long = unpivot_counts(wide, df.columns, "column_name", "null_rows")
    return long.select(
        F.lit(feed).alias("feed"), "column_name", F.col("null_rows").cast("long"), F.col("total_rows").cast("long")
    )


def negative_amounts(df: DataFrame, feed: str) -> DataFrame:
    """Refund-like rows (total below zero) per month of the trip date."""
    total = F.col(TOTAL_COLUMNS[feed])
    return (
        df.where(total < 0)
        .groupBy(F.year("Date").alias("anno"), F.month("Date").alias("mese"))
        .agg(F.count(F.lit(1)).alias("negative_rows"), F.sum(total).cast("double").alias("negative_total"))
        .select(F.lit(feed).alias("feed"), "*")
    )


def outside_date_range(df: DataFrame, feed: str, first: str, last: str) -> DataFrame:
    """Rows dated outside [first, last] or undated, per year."""
    d = F.col("Date")
    out = d.isNull() | (d < F.lit(first).cast("date")) | (d > F.lit(last).cast("date"))
    return (
        df.where(out)
        .groupBy(F.year(d).alias("anno"))
        .agg(F.count(F.lit(1)).alias("out_rows"))
        .select(F.lit(feed).alias("feed"), "anno", "out_rows")
    )


def malformed_times(df: DataFrame, feed: str) -> DataFrame:
    """NULL and unparsable clock texts per side."""
    pu, do = TIME_COLUMNS[feed]
    aggs = []
    for side, col in (("pickup", pu), ("dropoff", do)):
        t = F.col(col)
        bad = t.isNotNull() & ~is_clock_text(truncate_time(t))
        aggs += [F.count(F.when(t.isNull(), 1)).alias(f"{side}_null"), F.count(F.when(bad, 1)).alias(f"{side}_bad")]
    wide = df.agg(*aggs)
    return wide.selectExpr(
        "stack(2, 'pickup', pickup_null, pickup_bad, 'dropoff', dropoff_null, dropoff_bad)"
        " as (side, null_rows, malformed_rows)"
    ).select(F.lit(feed).alias("feed"), "side", "null_rows", "malformed_rows")


def calendar_expectations() -> dict[str, Column]:
    """Expected value of each carried calendar column, from ``Date``."""
    d = F.col("Date")
    return {
        "FiscalYear": cal.fiscal_year(d),
        "FiscalQuarter": cal.fiscal_quarter(d),
        "FiscalMonthNumber": cal.month_number(d),
        "FiscalMonthOfQuarter": cal.month_of_quarter(d),
        "DayOfWeek": cal.day_of_week(d),
        "FiscalMonthName": cal.month_name(d),
        "DayName": cal.day_name(d),
        "DayOfMonthNumber": cal.day_of_month(d),
    }


def calendar_mismatches(yellow: DataFrame) -> DataFrame:
    """Rows whose carried calendar value is NULL or differs from the date's."""
    dated = yellow.where(F.col("Date").isNotNull())
    exp = calendar_expectations()
    aggs = [
        F.count(F.when(F.col(c).isNull() | (F.col(c) != e), 1)).alias(c) for c, e in exp.items()
    ]
    return unpivot_counts(dated.agg(*aggs), list(exp), "column_name", "mismatched_rows")


def flag_profile(df: DataFrame, feed: str) -> DataFrame:
    """Raw flag texts with their cleaned value and row counts."""
    raw = F.col(FLAG_COLUMNS[feed])
    return (
        df.groupBy(raw.alias("raw_flag"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(feed).alias("feed"), "raw_flag", normalize_flag(F.col("raw_flag")).alias("flag"), "rows")
    )
