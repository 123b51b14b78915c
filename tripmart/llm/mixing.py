"""Mix sources to target weights by systematic sampling.

Each source gets a target number of words.  A document's expected number of
copies is its source's target over its source's size.  The expected copies are
summed along the source, one random offset is added, and a document is taken
once for each whole number that the sum crosses at it.  A source therefore
takes exactly its expected number of copies (rounded), and because documents
are lined up by size, its words come close to the target as well.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.common import read_table, running_total, stored, words

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# Expected copies are whole billionths, so that sums are exact in any order.
UNIT = 1_000_000_000
# Documents of one source and size class are sorted in groups of about this many.
ROWS_PER_BLOCK = 200_000
# Above this many sources their targets are joined by a shuffle.
MAX_BROADCAST_SOURCES = 100_000


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """``(source_key, source_size, target)`` from rows of ``(source_key, size)``.

    Sources in order of ``source_key`` get the weights in turn and share the
    total size by them.  No target exceeds ``max_repeats`` times its source's
    size; the excess is shared again among the others.  That settles at one
    level of words per weight: the largest of the levels reached when the
    sources with the smallest limit per weight are closed one after another.
    """
    place = F.row_number().over(Window.orderBy("source_key"))
    weighted = (
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * max_repeats)
    )
    closing = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    closed = F.coalesce(F.sum("limit").over(closing.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    still_open = F.sum("weight").over(closing.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        weighted.withColumn("level", (F.sum("source_size").over(everything) - closed) / still_open)
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source_key",
            "source_size",
            F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")).alias("target"),
        )
    )


def mix_sources(
    docs: DataFrame,
    size: str = "size",
    source: str = "source",
    row_id: str = "doc_id",
    weights: Sequence[int] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """``(row, size, source_size, target, copies)`` for every row of ``docs``.

    ``row`` is the whole input row as a struct, so input columns may have any
    names.  A NULL source is a source of its own, after all others; a NULL size
    counts as 0.  Rows equal in source, size and id are interchangeable.  The
    same input and seed give the same copies.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(docs[size], F.lit(0)).cast("long").alias("size"),
        # Known sources start with "0" and the missing one is "1": no NULL, and last in order.
        F.coalesce(F.concat(F.lit("0"), docs[source]), F.lit("1")).alias("source_key"),
        docs[row_id].alias("row_id"),
    )
    sizes = rows.select("source_key", "size")
    parts = max(1, sizes.count() // ROWS_PER_BLOCK)
    expected = F.when(
        F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * UNIT)
    ).otherwise(0).cast("long")
    targets = stored(source_targets(sizes, weights, max_repeats), "source-targets")
    if few := targets.count() <= MAX_BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    placed = (
        rows.join(targets, "source_key")
        .withColumn("expected", expected)
        .withColumn("size_class", F.floor(F.log2(F.col("size") + 1.0) * 4).cast("int"))
        .withColumn("part", F.pmod(F.xxhash64("row_id", F.lit(seed)), F.lit(parts)).cast("int"))
    )
    if not few:  # a join on the source leaves each source in one task; deal it out again
        placed = placed.repartition("source_key", "size_class", "part")
    summed = running_total(
        placed, F.col("expected"), ["source_key"], ["size_class", "part"], ["size", "row_id"], "before"
    )
    started = summed.withColumn("start", F.col("before") + F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(UNIT)))
    crossed = F.expr(f"cast((start + expected) div {UNIT} - start div {UNIT} as int)")
    return started.select("row", "size", "source_size", "target", crossed.alias("copies"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes.

    One row per document: its size in words, its source's size and target, and
    the words taken (size times copies).
    """
    docs = read_table(spark, base_dir, "documents")
    sizes = stored(docs.select("doc_id", "source", F.size(words(F.col("text"))).alias("size")), "mix-sizes")
    mixed = mix_sources(sizes)
    return mixed.select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document of ``docs`` as often as the mix takes it."""
    sized = docs.select(F.struct("*").alias("doc"), "doc_id", "source", F.size(words(F.col("text"))).alias("size"))
    copies = mix_sources(sized).filter("copies > 0")
    return copies.select("row.doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
