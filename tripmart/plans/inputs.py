"""Shared inputs of the jobs: raw feeds and the clean trips derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import cleaning
from tripmart.sources.tables import read_green, read_yellow


def feeds(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(green, yellow) raw feed tables under ``base``."""
    return read_green(spark, base), read_yellow(spark, base)


def clean_trips(spark: SparkSession, base: str, midnight: str = "signed") -> DataFrame:
    """Clean trips of the feeds under ``base``, as a lazy 32-column DataFrame."""
    green, yellow = feeds(spark, base)
    return cleaning.clean_trips(green, yellow, midnight).clean


def rejected_trips(spark: SparkSession, base: str) -> DataFrame:
    """Rejected trips of the feeds under ``base``, lazily."""
    green, yellow = feeds(spark, base)
    return cleaning.clean_trips(green, yellow).rejects


def routed_trips(spark: SparkSession, base: str) -> DataFrame:
    """Every feed row with its clean columns, ``feed`` and routing ``status``."""
    green, yellow = feeds(spark, base)
    return cleaning.routed_trips(green, yellow)
