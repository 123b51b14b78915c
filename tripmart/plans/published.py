"""The load of published trip records: made into feed files, then cleaned like any other feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.config import job_dir
from tripmart.operators.cleaning import CleaningResult, clean_trips
from tripmart.operators.published import green_feed, yellow_feed
from tripmart.sources.csv import read_green_csv, read_yellow_csv, write_feed_csv


def load_published(
    spark: SparkSession, green: DataFrame, yellow: DataFrame, zones: DataFrame, out_dir: str | None = None
) -> CleaningResult:
    """Writes both feeds of the records as CSV to ``out_dir`` and cleans them from there."""
    out = (out_dir or job_dir(spark, "published-records")).rstrip("/")
    write_feed_csv(green_feed(green, zones), f"{out}/green_csv")
    write_feed_csv(yellow_feed(yellow, zones), f"{out}/yellow_csv")
    return clean_trips(read_green_csv(spark, f"{out}/green_csv"), read_yellow_csv(spark, f"{out}/yellow_csv"))
