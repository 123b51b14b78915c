"""Validation and profiling jobs over the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import outliers
from tripmart.operators import quality as q
from tripmart.plans import inputs
from tripmart.sources.tables import read_zones

# Expected reporting span of the feeds, inclusive.
SPAN_FIRST = "2019-01-01"
SPAN_LAST = "2021-12-31"


def _both(spark: SparkSession, base: str, fn) -> DataFrame:
    green, yellow = inputs.feeds(spark, base)
    return fn(green, "green").unionByName(fn(yellow, "yellow"))


def total_amount_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return _both(spark, base, q.amount_check)


def zone_lookup_mismatch(spark: SparkSession, base: str) -> DataFrame:
    green, yellow = inputs.feeds(spark, base)
    return q.zone_mismatches(q.zone_sides(green, yellow), read_zones(spark, base))


def zone_name_variants(spark: SparkSession, base: str) -> DataFrame:
    green, yellow = inputs.feeds(spark, base)
    return q.zone_name_variants(q.zone_sides(green, yellow))


def duplicate_trip_rows(spark: SparkSession, base: str) -> DataFrame:
    return _both(spark, base, q.duplicate_rows)


def feed_null_profile(spark: SparkSession, base: str) -> DataFrame:
    return _both(spark, base, q.null_profile)


def negative_amount_trips(spark: SparkSession, base: str) -> DataFrame:
    return _both(spark, base, q.negative_amounts)


def trips_outside_date_range(
    spark: SparkSession, base: str, first: str = SPAN_FIRST, last: str = SPAN_LAST
) -> DataFrame:
    return _both(spark, base, lambda df, feed: q.outside_date_range(df, feed, first, last))


def malformed_time_trips(spark: SparkSession, base: str) -> DataFrame:
    return _both(spark, base, q.malformed_times)


def calendar_mismatch(spark: SparkSession, base: str) -> DataFrame:
    _, yellow = inputs.feeds(spark, base)
    return q.calendar_mismatches(yellow)


def flag_values_profile(spark: SparkSession, base: str) -> DataFrame:
    return _both(spark, base, q.flag_profile)


def fare_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Clean trips far outside the usual distance or total of their pickup location."""
    return outliers.fare_outliers(inputs.clean_trips(spark, base))
