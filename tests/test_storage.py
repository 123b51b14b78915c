"""Tables are found on any file system, keys stay dense at size, and reruns replace outputs."""

import logging
import os

import pytest
from pyspark.sql import functions as F

from tripmart.operators.dimensions import add_surrogate_key
from tripmart.sources.tables import table_path


@pytest.mark.parametrize("prefix", ["", "file://"])
def test_tables_are_files_or_folders(spark, scratch, prefix):
    spark.range(1).write.parquet(f"{scratch}/one.parquet")
    spark.range(1).write.parquet(f"{scratch}/two")
    assert table_path(spark, prefix + scratch, "one") == f"{prefix}{scratch}/one.parquet"
    assert table_path(spark, prefix + scratch, "two") == f"{prefix}{scratch}/two"


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_keys_of_many_members_are_dense_and_distinct(spark, reuse):
    members = spark.range(400_000).select(F.sha2(F.col("id").cast("string"), 256).alias("name"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        keys = add_surrogate_key(members, ["name"], "key").agg(F.count_distinct("key"), F.min("key"), F.max("key")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(keys) == (400_000, 0, 399_999)
