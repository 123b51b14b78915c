"""Incremental loads: month-by-month clean trip loads and the zone upsert.

Monthly load: each batch holds the feed rows of one calendar month (NULL
dates form their own batch).  It is cleaned with the same rules as the full
job and written, in one job, into the month's folder of a table partitioned by
``load_month`` and ``outcome`` (clean or rejected): reloading a month replaces
all of its rows and no others, and a stopped load resumes by loading the
remaining months again.

Zone upsert: new pickup zone members of a batch are appended with keys above
the current maximum; existing members and their keys are never rewritten, and
reloading a batch finds no new member.  New keys are per-task unique ids
shifted above the maximum, so assigning them needs no global ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripmart.operators.cleaning import CLEAN, DROPPED, routed_trips
from tripmart.operators.dimensions import ZONE_PICKUP_DIM, dimension_members
from tripmart.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA
from tripmart.sources.tables import write_partitioned

PARTITION_COLUMN = "load_month"


def month_key(d):
    """Partition value of a date: ``yyyy-MM`` text, NULL for a NULL date."""
    return F.date_format(d, "yyyy-MM")


def month_batch(df: DataFrame, month: str | None) -> DataFrame:
    """Rows of one ``yyyy-MM`` month (or the undated rows), as a pushed-down range filter."""
    d = F.col("Date")
    if month is None:
        return df.where(d.isNull())
    first = F.to_date(F.lit(f"{month}-01"))
    return df.where((d >= first) & (d < F.add_months(first, 1)))


OUTCOME_COLUMN = "outcome"
# The folder name by which partitioned tables mark NULL.
UNDATED = "__HIVE_DEFAULT_PARTITION__"


def load_month(
    spark: SparkSession, green_batch: DataFrame, yellow_batch: DataFrame, table_path: str, month: str | None
) -> None:
    """Cleans the batch of one month and replaces all that the table holds of it.

    The month's folder is overwritten as a whole, so a reload without clean or
    without rejected rows leaves no older ones behind.
    """
    routed = routed_trips(green_batch, yellow_batch).where(F.col("status") != DROPPED)
    out = routed.select(
        *CLEAN_COLUMNS,
        F.col("status").alias(OUTCOME_COLUMN),
    )
    folder = f"{table_path.rstrip('/')}/{PARTITION_COLUMN}={month or UNDATED}"
    write_partitioned(out, folder, OUTCOME_COLUMN, mode="overwrite")


def read_loaded(spark: SparkSession, table_path: str, outcome: str = CLEAN) -> DataFrame:
    """The loaded clean (or rejected) trips, 32 columns; partition pruning on the outcome."""
    partitions = CLEAN_SCHEMA.fields + [StructField(PARTITION_COLUMN, StringType()), StructField(OUTCOME_COLUMN, StringType())]
    table = spark.read.schema(StructType(partitions)).parquet(table_path)
    return table.where(F.col(OUTCOME_COLUMN) == outcome).select(*CLEAN_COLUMNS)


def upsert_zone_members(spark: SparkSession, store_path: str, batch_clean: DataFrame, exists: bool) -> None:
    """Merges a batch's complete pickup zones into the stored pickup zone dimension.

    New members get distinct keys above the stored maximum and are appended;
    stored rows are never rewritten.
    """
    spec = ZONE_PICKUP_DIM
    natural = list(spec.natural)
    members = dimension_members(batch_clean, spec)
    if exists:
        stored = spark.read.parquet(store_path)
        members = members.join(stored.select(*natural), natural, "left_anti")
        top = stored.agg(F.max(spec.key)).first()[0]
        offset = -1 if top is None else int(top)
    else:
        offset = -1
    keyed = members.withColumn(spec.key, F.monotonically_increasing_id() + F.lit(offset + 1))
    keyed.select(*natural, spec.key).write.mode("append" if exists else "overwrite").parquet(store_path)
