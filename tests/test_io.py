"""Round trips through the CSV, Parquet and Arrow IPC sources and sinks."""

import glob
import os

from pyspark.sql import DataFrameWriter

from helpers import assert_same_rows
from tripmart.plans import inputs
from tripmart.sources import arrow_ipc, tables


def _write_feed(df, path):
    df.write.mode("overwrite").options(
        header="true", escape='"', emptyValue="", nullValue="",
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    ).csv(path)


def test_arrow_ipc_round_trip(spark, small, scratch):
    df = inputs.clean_trips(spark, small).select("Date", "Total_amount", "durata_viaggio_secondi")
    path = f"{scratch}/arrow"
    assert arrow_ipc.write_arrow_ipc(df.limit(50), path) == 50
    assert arrow_ipc.write_arrow_ipc(df.repartition(3), path, rows_per_batch=100) == df.count()
    # A file that a failed attempt left behind is not part of the table.
    with open(f"{path}/part-00000-stray.arrow", "wb") as f:
        f.write(b"unfinished")
    back = arrow_ipc.read_arrow_ipc(spark, path, batches_per_partition=2)
    assert back.rdd.getNumPartitions() > 3
    assert_same_rows(back.collect(), df.collect())


def test_large_arrow_tables_fall_into_a_bounded_number_of_partitions():
    files = [arrow_ipc.IpcFile(f"part-{i}", 20_000 + i, {}) for i in range(20)]
    parts = arrow_ipc.ArrowIpcReader(files, 3).partitions()
    assert len(parts) <= arrow_ipc.MOST_PARTITIONS + len(files)
    read = [(p.file, batch) for p in parts for batch in range(p.first, p.stop)]
    assert read == [(f.path, batch) for f in files for batch in range(f.batches)]


def test_partitioned_tables_are_written_without_sorting(spark, scratch, monkeypatch):
    # Spark leaves out the sort if a task may keep several files open.
    allowed = []
    write = DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        allowed.append(int(spark.conf.get(tables.OPEN_FILES_KEY)))
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    before = spark.conf.get(tables.OPEN_FILES_KEY)
    # More partitions than files that may be open.
    rows = spark.range(1000).selectExpr("id", "CAST(id % 150 AS STRING) AS part").coalesce(1)
    tables.write_partitioned(rows, f"{scratch}/parts", "part")
    assert allowed == [tables.OPEN_FILES] and spark.conf.get(tables.OPEN_FILES_KEY) == before
    back = spark.read.schema(rows.schema).parquet(f"{scratch}/parts")
    assert_same_rows(back.collect(), rows.collect())
