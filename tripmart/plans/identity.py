"""Jobs that tell single trips apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.identity import with_durable_ids
from tripmart.plans import inputs


def durable_trip_ids(spark: SparkSession, base: str) -> DataFrame:
    """Clean trips with ids that a rebuild gives them again."""
    return with_durable_ids(inputs.clean_trips(spark, base))
