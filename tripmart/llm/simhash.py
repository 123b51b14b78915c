"""Near-duplicate groups by SimHash fingerprints and covering locality-sensitive hashing.

A text's fingerprint has 64 bits; a bit is 1 if it is set in over half of the
text's shingle hashes.  Fingerprints that differ in at most ``radius`` bits are
linked.  All such pairs are found, not most of them: each bit position gets a
vector of ``radius + 1`` bits, and each of the 2^(radius+1) - 1 tables keeps
the positions whose vector has an odd product with the table's number.  The
vectors of ``radius`` positions never span the whole space, so for any set of
differing bits some table keeps none of them and both fingerprints fall into
the same bucket there.

Buckets are compared in full, but only links that join two parts of a bucket
are written, so a bucket of n fingerprints yields fewer than n links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tripmart.llm.common import read_table, stored
from tripmart.llm.components import connected_components

BITS = 64
SHINGLE = 3
RADIUS = 3
SEED = 42
# Fingerprints of one bucket compared in one task; larger buckets are compared in pairs of parts.
PART = 4096


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Unsigned fingerprint of ``text``; 0 if it has no word."""
    # Methods of bytes lower and split by ASCII letters and white space alone.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    width = min(shingle, len(words))
    stops = (ends[width - 1 :] - 1).tolist()
    starts = [0, *ends[: len(words) - width].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""

    @arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), dtype=np.uint64, count=len(texts))
        return pa.array(found.view(np.int64))

    return compute(text)


def covering_masks(radius: int = RADIUS) -> list[int]:
    """One mask of kept bits per table, as signed numbers; see the module's text."""
    tables = 1 << (radius + 1)
    masks = []
    for table in range(1, tables):
        # Positions take the nonzero vectors in turn, so that all tables keep about half of the bits.
        kept = sum(1 << bit for bit in range(BITS) if ((bit % (tables - 1) + 1) & table).bit_count() % 2)
        masks.append(kept - (1 << BITS) if kept >> (BITS - 1) else kept)
    return masks


def bucket_links(left: np.ndarray, right: np.ndarray | None, radius: int) -> np.ndarray:
    """Pairs within ``radius`` bits that join all connected fingerprints of ``left``.

    With ``right``, only pairs between the two arrays count.  Returns rows of
    two fingerprints.  A fingerprint leaves the search once a pair has reached
    it, so there are fewer pairs than fingerprints.
    """
    pools = [left] if right is None else [left, right]
    found, waiting = [np.empty((0, 2), dtype=np.uint64)], []
    while waiting or len(pools[0]):
        if waiting:
            side, x = waiting.pop()
        else:
            side, x, pools[0] = 0, pools[0][0], pools[0][1:]
        to = 0 if right is None else 1 - side
        near = np.bitwise_count(pools[to] ^ x) <= radius
        if near.any():
            reached, pools[to] = pools[to][near], pools[to][~near]
            found.append(np.stack([np.full(len(reached), x), reached], axis=1))
            waiting.extend((to, y) for y in reached)
    return np.concatenate(found)


def _compare_buckets(columns: list[np.ndarray], radius: int) -> pa.RecordBatch:
    """Links ``(a, b)`` of whole buckets, given as sorted columns ``bucket, side, print``."""
    bucket, side, prints = columns[0], columns[1], columns[2].view(np.uint64)
    starts = np.flatnonzero(np.concatenate([[len(bucket) > 0], bucket[1:] != bucket[:-1]]))
    size = np.diff(np.append(starts, len(bucket)))
    pairs = starts[size == 2]
    near = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= radius]
    found = [np.stack([prints[near], prints[near + 1]], axis=1)]
    for a, n in zip(starts[size > 2], size[size > 2]):
        first = a + np.count_nonzero(side[a : a + n] == 0)
        found.append(bucket_links(prints[a:first], prints[first : a + n] if side[a : a + n].any() else None, radius))
    links = np.concatenate(found).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])


def _links_of_buckets(radius: int):
    """Compares buckets that arrive as sorted rows; one may go on in the next batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, dtype=t) for t in (np.int64, np.int32, np.int64)]
        for batch in batches:
            rest = [np.concatenate([x, y.to_numpy(zero_copy_only=False)]) for x, y in zip(rest, batch.columns)]
            whole = np.searchsorted(rest[0], rest[0][-1]) if len(rest[0]) else 0
            yield _compare_buckets([x[:whole] for x in rest], radius)
            rest = [x[whole:] for x in rest]
        yield _compare_buckets(rest, radius)

    return run


def near_links(prints: DataFrame, radius: int = RADIUS, part: int = PART) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has one distinct ``print`` per row.  A bucket of more than
    ``part`` fingerprints is cut into parts by hash, and each part is compared
    with itself and each other part in its own group.
    """
    keyed = prints.select(
        "print",
        F.explode(
            F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(covering_masks(radius))])
        ).alias("bucket"),
    )
    counted = keyed.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / part).cast("int")
    mine = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    # Group (i, j) with i <= j compares part i with part j; a fingerprint of part p is in all with i or j = p.
    groups = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda p: F.struct(
            F.xxhash64("bucket", F.least(p, F.col("mine")), F.greatest(p, F.col("mine"))).alias("bucket"),
            (p < F.col("mine")).cast("int").alias("side"),
        ),
    )
    shared = keyed.join(counted, "bucket").withColumn("parts", parts).withColumn("mine", mine)
    dealt = shared.select("print", F.explode(groups).alias("g")).select("g.bucket", "g.side", "print")
    return (
        dealt.repartition("bucket")
        .sortWithinPartitions("bucket", "side", "print")
        .mapInArrow(_links_of_buckets(radius), "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, print, component_id)``: each document's fingerprint and group.

    A group holds all documents that links of at most ``radius`` differing bits
    connect; its id is its smallest ``doc_id``.  NULL and blank texts have
    fingerprint 0 and are linked like any other.  Rows with equal ids are kept.
    """
    marked = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("print")), "fingerprints")
    distinct = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = stored(connected_components(near_links(distinct.select("print"), radius)), "fingerprint-groups")
    grouped = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.join(smallest, "root").select("print", "component_id"), "print")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The first row of each near-duplicate group of ``docs``, with all its columns.

    Rows are told apart by id and text, and of wholly equal ones one stays, so
    repeated and NULL ids do no harm.
    """
    row = F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_id"))
    groups = near_duplicate_groups(docs.select(row.alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    counted = groups.groupBy("row", "component_id").agg(F.count("*").alias("n"))
    # Stored, as the size of a stored table lets a small one be sent to all tasks instead of shuffling the texts.
    later = stored(counted.filter("row != component_id").select("row"), "later-copies")
    repeated = stored(counted.filter("row = component_id AND n > 1").select("row"), "repeated-rows")
    named = docs.withColumn("_row", row)
    first = named.join(later, named["_row"] == later["row"], "left_anti")
    same = first["_row"] == repeated["row"]
    once = first.join(repeated, same, "left_semi").dropDuplicates(["_row"])
    return first.join(repeated, same, "left_anti").union(once).drop("_row")
