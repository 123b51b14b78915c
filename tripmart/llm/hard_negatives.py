"""Mine hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Searches for the highest inner products prune by length and by coordinate.
Rows are read in order of falling length, in buckets that hold a sorted list
per coordinate.  A row can only reach a score if its length suffices and if
each of its coordinates lies in a range that follows from the anchor's
coordinate and the score.  The ranges of the anchor's largest coordinates are
looked up in the sorted lists, their candidate sets are intersected, and what is
left is scored exactly.  The score to reach rises with each find.

Anchors are sent to all tasks in slices of bounded size; the rows stay where
they are, and only the best finds of each task are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.common import read_table, stored

POSITIVES = 5
NEGATIVES = 5
MIN_PERCENT = 80  # of the positive's score
BUCKET_ROWS = 4096
FOCUS = 4  # coordinates whose ranges are intersected
SLICE_QUERIES = 20_000  # searches sent to all tasks at once
SCALE = 256


@dataclass
class Searches:
    """For each search a vector and which rows count: their label, lowest and highest score."""

    vectors: np.ndarray
    anchor: np.ndarray
    label: np.ndarray
    same_label: bool
    lowest: np.ndarray
    highest: np.ndarray


class Bucket:
    """Rows of similar length with a sorted list per coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.length = float(np.sqrt((vectors**2).sum(axis=1).max()))
        self.order = np.argsort(vectors, axis=0)
        self.sorted = np.take_along_axis(vectors, self.order, axis=0)

    def candidates(self, vector: np.ndarray, length: float, score: float) -> np.ndarray | None:
        """Positions of all rows that may reach ``score``; None if that is most of the bucket."""
        reach = length * self.length
        if score > reach * (1 + 1e-9):
            return np.empty(0, dtype=np.int64)
        if score <= 0 or reach == 0:
            return None
        focus = np.argsort(-np.abs(vector))[:FOCUS]
        mine, cosine = vector[focus] / length, min(1.0, score / reach)
        spread = np.sqrt(np.maximum(0, 1 - mine**2)) * np.sqrt(1 - cosine**2) + 1e-9
        low = np.where(mine <= -cosine, -1 - 1e-9, mine * cosine - spread) * self.length
        high = np.where(mine >= cosine, 1 + 1e-9, mine * cosine + spread) * self.length
        first = [np.searchsorted(self.sorted[:, f], a, "left") for f, a in zip(focus, low)]
        last = [np.searchsorted(self.sorted[:, f], b, "right") for f, b in zip(focus, high)]
        sizes = np.subtract(last, first)
        at = int(sizes.argmin())
        if 2 * sizes[at] > len(self.ids):
            return None
        found = self.order[first[at] : last[at], focus[at]]
        values = self.vectors[np.ix_(found, focus)]
        return found[((values >= low) & (values <= high)).all(axis=1)]


class Best:
    """The ``k`` best rows of each search so far: higher scores first, then smaller ids."""

    def __init__(self, searches: Searches, k: int):
        self.searches, self.k = searches, k
        self.lengths = np.sqrt((searches.vectors**2).sum(axis=1))
        self.found = [(np.empty(0), np.empty(0, dtype=np.int64))] * len(searches.anchor)
        self.needed = searches.lowest.astype(np.float64)

    def add(self, at: int, bucket: Bucket, rows: np.ndarray | slice, scores: np.ndarray) -> None:
        s = self.searches
        ids = bucket.ids[rows]
        fits = (scores >= self.needed[at]) & (scores <= s.highest[at]) & (ids != s.anchor[at])
        fits &= (bucket.labels[rows] == s.label[at]) == s.same_label
        if not fits.any():
            return
        scores = np.concatenate([self.found[at][0], scores[fits]])
        ids = np.concatenate([self.found[at][1], ids[fits]])
        first = np.lexsort((ids, -scores))[: self.k]
        self.found[at] = scores[first], ids[first]
        if len(first) == self.k:
            self.needed[at] = scores[first[-1]]

    def search(self, bucket: Bucket) -> None:
        vectors = self.searches.vectors
        whole = []
        for at, (vector, length) in enumerate(zip(vectors, self.lengths)):
            rows = bucket.candidates(vector, length, self.needed[at])
            if rows is None:
                whole.append(at)
            elif len(rows):
                self.add(at, bucket, rows, bucket.vectors[rows] @ vector)
        for start in range(0, len(whole), 256):
            part = whole[start : start + 256]
            for at, scores in zip(part, vectors[part] @ bucket.vectors.T):
                self.add(at, bucket, slice(None), scores)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search_task(searches, k: int):
    """Searches a task's rows, which come in order of falling length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(searches.value, k)
        for batch in batches:
            for start in range(0, batch.num_rows, BUCKET_ROWS):
                ids, labels, vectors = batch.slice(start, BUCKET_ROWS).columns
                best.search(Bucket(ids.to_numpy(), labels.to_numpy(), _matrix(vectors)))
        sizes = [len(ids) for _, ids in best.found]
        scores, ids = (np.concatenate([x[i] for x in best.found] or [np.empty(0)]).astype(np.int64) for i in (0, 1))
        search = np.repeat(np.arange(len(sizes)), sizes)
        yield pa.RecordBatch.from_arrays([pa.array(search), pa.array(ids), pa.array(scores)], names=["search", "vec_id", "score"])

    return run


def best_rows(rows: DataFrame, searches: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``(anchor_id, key, rank, vec_id, score)``: the ``k`` best of ``rows`` for each search.

    ``rows (vec_id, label, vector)`` holds whole numbers and comes in order of
    falling length.  ``searches`` has ``anchor_id, key, label, vector, lowest,
    highest``; rows count if they have the same label (or another one), a score
    between the two limits and another id than the anchor.
    """
    spark = rows.sparkSession
    columns = ["anchor_id", "key", "label", "vector", "lowest", "highest"]
    slices = max(1, -(-searches.count() // SLICE_QUERIES))
    result = None
    for number in range(slices):
        mine = searches.filter(F.pmod(F.xxhash64("anchor_id", "key"), F.lit(slices)) == number).select(*columns)
        # About SLICE_QUERIES rows.
        table = mine.toArrow().combine_chunks()
        anchor, key, label, lowest, highest = (table[c].to_numpy() for c in columns if c != "vector")
        if not len(anchor):
            continue
        vectors = _matrix(table["vector"].combine_chunks())
        sent = spark.sparkContext.broadcast(Searches(vectors, anchor, label, same_label, lowest, highest))
        names = spark.createDataFrame(pa.table({"search": np.arange(len(anchor)), "anchor_id": anchor, "key": key}))
        found = rows.mapInArrow(_search_task(sent, k), "search long, vec_id long, score long")
        order = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        part = stored(ranked.join(F.broadcast(names), "search").drop("search"), "best-rows")
        result = part if result is None else result.union(part)
    return result


def hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = POSITIVES, negatives: int = NEGATIVES, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors (vec_id, label, vector)`` holds vectors of whole numbers (inner
    products below 2^53); anchors are the rows that the condition ``is_anchor``
    selects.  An anchor's positives are its best rows of the same label.  Its
    negatives for each are the best rows of other labels that score between
    ``min_percent`` of the positive's score and that score.  Ties go to the
    smaller id.  Rows with a NULL anywhere take no part; shorter vectors are
    filled up with zeros.  Anchors without positives or negatives give no rows.
    """
    known = vectors.select("vec_id", "label", "vector").filter(
        "vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    )
    width = known.agg(F.max(F.size("vector"))).first()[0] or 1
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = stored(
        known.select("vec_id", F.col("label").cast("long").alias("label"), filled.alias("vector"))
        .withColumn("length", length)
        .repartitionByRange(F.desc("length"), "vec_id")
        .sortWithinPartitions(F.desc("length"), "vec_id")
        .drop("length"),
        "vectors-by-length",
    )
    anchors = rows.filter(is_anchor).withColumnRenamed("vec_id", "anchor_id").dropDuplicates(["anchor_id"])
    every = anchors.select(
        "*", F.lit(0).cast("long").alias("key"), F.lit(float("-inf")).alias("lowest"), F.lit(float("inf")).alias("highest")
    )
    found = best_rows(rows, every, positives, True)
    if found is None:
        return rows.sparkSession.createDataFrame([], RESULT)
    near = found.select("anchor_id", F.col("vec_id").alias("key"), F.col("score").cast("double").alias("highest"))
    limited = near.join(anchors, "anchor_id").withColumn("lowest", F.ceil(F.col("highest") * min_percent / 100).cast("double"))
    chosen = best_rows(rows, limited, negatives, False)
    if chosen is None:
        return rows.sparkSession.createDataFrame([], RESULT)
    return chosen.join(near, ["anchor_id", "key"]).select(
        "anchor_id",
        F.col("key").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("highest").cast("long").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def embedding_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every hundredth row of ``embeddings``.

    Components are cut to whole 256ths.  Every seventh row gets the next label,
    which makes rows of one cluster disagree.
    """
    finite = "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    rows = read_table(spark, base_dir, "embeddings").filter(finite)
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    return hard_negatives(rows.select("vec_id", label.alias("label"), whole.alias("vector")), "vec_id % 100 = 0")
