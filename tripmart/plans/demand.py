"""Jobs that size the fleet and the streams from the feeds and their receipt log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import demand
from tripmart.plans import inputs
from tripmart.sources.tables import table_path

LEARN_FROM, LEARN_TO = dt.date(2019, 1, 1), dt.date(2021, 12, 3)


def peak_trips_under_way(spark: SparkSession, base: str) -> DataFrame:
    """The most trips under way at one moment, per day and colour."""
    return demand.peak_trips_under_way(inputs.clean_trips(spark, base))


def forecast_daily_demand(
    spark: SparkSession, base: str, learn_from: dt.date = LEARN_FROM, learn_to: dt.date = LEARN_TO
) -> DataFrame:
    """Forecast and actual daily trips per pickup borough for the four weeks after ``learn_to``."""
    return demand.forecast_daily_demand(inputs.clean_trips(spark, base), learn_from, learn_to)


def late_arrivals_by_feed(spark: SparkSession, base: str) -> DataFrame:
    """Lateness of received rows per feed and month, from the table ``feed_arrivals``."""
    return demand.late_arrivals(spark.read.parquet(table_path(spark, base, "feed_arrivals")))
