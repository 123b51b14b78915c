"""Expected fares of the latest trips, to find overcharging and faults of meters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.fares import learn_rates, with_expected_fare
from tripmart.plans import inputs

FARE_COLUMNS = [
    "TaxiColor", "Date", "time_PU", "time_DO", "PU_location_ID", "DO_location_ID", "Trip_distance",
    "durata_viaggio_secondi", "Fare_amount", "tariffa_attesa",
]


def expected_fares(
    spark: SparkSession, base: str, first: dt.date = dt.date(2021, 10, 1), last: dt.date = dt.date(2021, 12, 31)
) -> DataFrame:
    """Each trip from ``first`` to ``last`` that has a fare, with the fare that trips before ``first`` lead to expect."""
    clean = inputs.clean_trips(spark, base)
    judged = clean.where(F.col("Date").between(first, last) & F.col("Fare_amount").isNotNull())
    return with_expected_fare(judged, learn_rates(clean.where(F.col("Date") < first))).select(*FARE_COLUMNS)
