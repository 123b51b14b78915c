"""Readers of the raw feed tables stored as Parquet.

A base folder holds ``green_trips``, ``yellow_trips`` and ``taxi_zones``; each
may be a single Parquet file (``<name>.parquet``) or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import GREEN_SCHEMA, YELLOW_SCHEMA, ZONE_SCHEMA

OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Partitions that a task writes side by side. Rows of any further ones are sorted first.
OPEN_FILES = 100


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that the path names."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder that the caller made itself in this run."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def write_partitioned(df: DataFrame, path: str, column: str, mode: str = "error") -> None:
    """Writes Parquet with one folder per value of ``column``; ``overwrite`` replaces all of ``path``.

    Spark sorts whole rows by partition before such a write, which spills in
    large tasks. Here a task keeps a file open for each partition instead.
    """
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES_KEY)
    conf.set(OPEN_FILES_KEY, str(max(int(before), OPEN_FILES)))
    try:
        df.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(column).parquet(path)
    finally:
        conf.set(OPEN_FILES_KEY, before)


def table_path(spark: SparkSession, base: str, name: str) -> str:
    """Path of table ``name`` under ``base``: ``<name>.parquet`` if present, else ``<name>``."""
    base = base.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    return candidate if path_exists(spark, candidate) else f"{base}/{name}"


def _read(spark: SparkSession, base: str, name: str, schema) -> DataFrame:
    df = spark.read.parquet(table_path(spark, base, name))
    # Select by name so a table with extra or reordered columns still yields
    # the declared layout; a missing column fails here, early and clearly.
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_green(spark: SparkSession, base: str) -> DataFrame:
    """The green feed, 29 declared columns."""
    return _read(spark, base, "green_trips", GREEN_SCHEMA)


def read_yellow(spark: SparkSession, base: str) -> DataFrame:
    """The yellow feed, 39 declared columns."""
    return _read(spark, base, "yellow_trips", YELLOW_SCHEMA)


def read_zones(spark: SparkSession, base: str) -> DataFrame:
    """The zone lookup, one row per location id."""
    return _read(spark, base, "taxi_zones", ZONE_SCHEMA)
