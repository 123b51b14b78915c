"""Star build jobs: dimensions and the trip fact, written as Parquet.

The build stages the clean trips as Parquet once (cutting the lineage back to
the feeds), derives and writes the eight bounded dimensions from that stage,
reads them back and resolves the fact's keys against the stored dimensions,
so the fact's keys are exactly those written.  With broadcast lookups the
fact is built without shuffling trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.config import fresh_dir, job_dir
from tripmart.operators import dimensions as dims
from tripmart.plans import inputs
from tripmart.schemas import FACT_NAME
from tripmart.sources.star import read_star, write_table
from tripmart.sources.tables import remove_folder


def write_counted(df: DataFrame, path: str) -> int:
    """Overwrites a Parquet table and returns its row count, observed during the write."""
    obs = Observation()
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return int(obs.get["rows"])


def build_star(
    spark: SparkSession,
    clean: DataFrame,
    base: str,
    row_counts: dict[str, int] | None = None,
    staged: bool = False,
) -> dict[str, DataFrame]:
    """Writes the star of ``clean`` under ``base`` and returns the stored tables.

    Unless ``staged`` says that ``clean`` already reads a stored table, it is
    first written once as Parquet, so the nine table builds read that stage
    rather than recomputing the cleaning.  When ``row_counts`` is given it
    receives each written table's row count.
    """
    base = base.rstrip("/")
    if not staged:
        stage = fresh_dir(spark, "clean-stage")
        clean.write.parquet(stage)
        clean = spark.read.parquet(stage)
    staged_clean = clean
    stored: dict[str, DataFrame] = {}
    rows: dict[str, int] = {}
    for spec in dims.DIMENSIONS:
        rows[spec.name] = write_counted(dims.build_dimension(staged_clean, spec), f"{base}/{spec.name}")
        stored[spec.name] = spark.read.parquet(f"{base}/{spec.name}")
    rows[FACT_NAME] = write_counted(dims.build_fact(staged_clean, stored, rows), f"{base}/{FACT_NAME}")
    if row_counts is not None:
        row_counts.update(rows)
    if not staged:
        remove_folder(spark, stage)
    return read_star(spark, base)


def star_of_feeds(spark: SparkSession, base: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Cleans the feeds under ``base`` and writes their star to ``out_dir``."""
    out = out_dir or job_dir(spark, "star")
    return build_star(spark, inputs.clean_trips(spark, base), out)


def build_star_fact(spark: SparkSession, base: str) -> DataFrame:
    """Builds and writes the star; returns the stored fact table."""
    return star_of_feeds(spark, base)[FACT_NAME]


def dimension(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One dimension table computed from the clean trips, with its keys."""
    return dims.build_dimension(inputs.clean_trips(spark, base), dims.DIMENSIONS_BY_NAME[name])


def dim_data(spark: SparkSession, base: str) -> DataFrame:
    return dimension(spark, base, "dim_data")


def dim_zona_pickup(spark: SparkSession, base: str) -> DataFrame:
    return dimension(spark, base, "dim_zona_pickup")


def dim_zona_dropoff(spark: SparkSession, base: str) -> DataFrame:
    return dimension(spark, base, "dim_zona_dropoff")


def dim_tempo_pickup(spark: SparkSession, base: str) -> DataFrame:
    return dimension(spark, base, "dim_tempo_pickup")


def dim_tempo_dropoff(spark: SparkSession, base: str) -> DataFrame:
    return dimension(spark, base, "dim_tempo_dropoff")


def dim_taxi(spark: SparkSession, base: str) -> DataFrame:
    return dimension(spark, base, "dim_taxi")


def dim_pagamento(spark: SparkSession, base: str) -> DataFrame:
    return dimension(spark, base, "dim_pagamento")


def dim_fornitore(spark: SparkSession, base: str) -> DataFrame:
    return dimension(spark, base, "dim_fornitore")


def unresolved_keys(fact: DataFrame) -> DataFrame:
    """NULL count of each foreign key of a fact, one row per key, in one pass."""
    aggs = [F.count(F.when(F.col(k).isNull(), 1)).alias(k) for k in dims_fact_keys()]
    wide = fact.agg(F.count(F.lit(1)).alias("_total"), *aggs)
    stack = ", ".join(f"'{k}', `{k}`" for k in dims_fact_keys())
    return wide.selectExpr(
        f"stack({len(dims_fact_keys())}, {stack}) as (foreign_key, null_rows)", "_total as total_rows"
    ).select("foreign_key", F.col("null_rows").cast("long"), F.col("total_rows").cast("long"))


def dims_fact_keys() -> list[str]:
    return [s.fact_key for s in dims.DIMENSIONS]


def fact_unresolved_keys(spark: SparkSession, base: str) -> DataFrame:
    """Builds the star and counts the fact rows with a NULL key, per key."""
    return unresolved_keys(build_star_fact(spark, base))
