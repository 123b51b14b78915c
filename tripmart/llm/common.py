"""Pieces shared by the corpus operators: reading tables, word splitting, running totals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.config import fresh_dir
from tripmart.sources.tables import table_path

# Words are maximal runs of characters other than space, tab, newline,
# vertical tab, form feed and carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, base_dir, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet to the session's shared scratch folder and read back.

    It cuts the lineage: later steps read files that every executor sees, so a
    lost executor costs no recomputation of what lies before.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], chars: int = 1 << 21) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of ``(id, text)`` batches in slices of about ``chars`` characters, which bounds a task's memory.

    NULL texts count as empty.
    """
    for batch in batches:
        held, size, first = [], 0, 0
        for at, text in enumerate(batch.column(1), 1):
            held.append(text.as_py() or "")
            size += len(held[-1])
            if size >= chars or at == batch.num_rows:
                yield batch.column(0).slice(first, at - first), held
                held, size, first = [], 0, at


def words(text: Column) -> Column:
    """The words of ``text`` as an array; NULL and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def running_total(
    df: DataFrame, value: Column, groups: Sequence[str], blocks: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the same group.

    Rows of a group are ordered by its ``blocks`` columns and then by
    ``order``.  Only block totals are summed per group and only one block at a
    time is sorted, so a group of any size spreads over many tasks.  ``groups``
    and ``blocks`` must hold no NULL; the value should be an integer, as sums of
    fractions depend on their order.
    """
    keys = [*groups, *blocks]
    totals = df.groupBy(*keys).agg(F.sum(value).alias("_block_total"))
    earlier_blocks = (
        Window.partitionBy(*groups).orderBy(*blocks).rowsBetween(Window.unboundedPreceding, -1)
    )
    before = totals.select(
        *keys, F.coalesce(F.sum("_block_total").over(earlier_blocks), F.lit(0)).alias("_before")
    )
    earlier_rows = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum(value).over(earlier_rows), F.lit(0))
    return df.join(before, keys).withColumn(name, F.col("_before") + inside).drop("_before")
