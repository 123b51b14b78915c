"""Group spelling variants: words one edit apart, found by composing finite-state machines.

The vocabulary is dealt into partitions, each with one initial state: the words
that share all characters before and behind a window in which the edit lies.
Per partition the windows form a minimised acceptor.  It is composed with a
transducer that makes exactly one edit, and with itself, and the accepted pairs
are enumerated.  Partitions with too many words get narrower windows, so none
outgrows a task.

Words are then hung on their commonest near word, and roots are found by
following these links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import read_table, stored

RUN = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
DAMAGED = 97  # one run in so many loses a character
FORM_FACTOR = 2  # a word's form is at least this many times as common
# Partitions with more words, or with wider windows, are cut further.
PARTITION_WORDS = 20_000
PARTITION_WINDOW = 100
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(doc_id, word)``: every run of letters in every text, A-Z in lower case; NULL texts have none."""
    lowered = F.translate(F.col(text), CAPITALS, CAPITALS.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(RUN), F.lit(0))).alias("word"))


def damage(doc_id: Column, word: Column, every: int = DAMAGED) -> Column:
    """``word`` without one character if a checksum of document and word is a multiple of ``every``.

    A NULL ``doc_id`` leaves the word whole.
    """
    sum_ = F.crc32(F.concat_ws(":", doc_id.cast("string"), word))
    at = (sum_ % F.length(word)).cast("int")
    cut = F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))
    return F.when(doc_id.isNotNull() & (sum_ % every == 0), cut).otherwise(word)


def vocabulary(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)`` of the words that are long and common enough."""
    counted = words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counted.filter(F.col("n") >= min_count)


# An acceptor's state is a number; it maps each character to the next state.  State 0 accepts.
Acceptor = list[dict[str, int]]


def minimal_acceptor(words: list[str]) -> tuple[Acceptor, int]:
    """The smallest acceptor of sorted, distinct words of one length, and its initial state.

    States with equal futures are merged as soon as no later word can add to them.
    """
    states: Acceptor = [{}]
    known: dict[tuple, int] = {}
    path: list[dict[str, int]] = [{}]
    last = ""

    def close(depth: int) -> None:
        """Registers the states of the last word below ``depth``."""
        for at in range(len(last), depth, -1):
            arcs = path.pop() if at < len(last) else None
            state = 0 if arcs is None else known.setdefault(tuple(arcs.items()), len(states))
            if state == len(states):
                states.append(arcs)
            path[-1][last[at - 1]] = state

    for word in words:
        common = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), 0)
        close(common)
        path += [{} for _ in range(len(word) - common - 1)]
        last = word
    close(0)
    states.append(path[0])
    return states, len(states) - 1


def accepted_pairs(shorter: list[str], longer: list[str]) -> Iterator[tuple[str, str]]:
    """Pairs one edit apart, from sorted distinct words of one length and of that length plus one.

    Walks the composed machine: before its edit both sides have read the same
    characters, behind it they must go on alike.  Yields pairs of two shorter
    words (one character replaced) and of a shorter and a longer word (one
    inserted).  A pair can come more than once where a character repeats.
    """
    states, first = minimal_acceptor(shorter)
    others, start = minimal_acceptor(longer) if longer else ([{}], None)

    def futures(machine: Acceptor):
        @lru_cache(maxsize=None)
        def common(a: int, b: int) -> tuple[str, ...]:
            """What both the state ``a`` of the shorter words and the state ``b`` of ``machine`` accept."""
            mine, its = states[a], machine[b]
            if not mine and not its:
                return ("",)
            return tuple(c + rest for c in mine.keys() & its.keys() for rest in common(mine[c], its[c]))

        return common

    replaced, inserted = futures(states), futures(others)
    waiting = [("", first, start)]
    while waiting:
        head, a, b = waiting.pop()
        arcs = list(states[a].items())
        for i, (c, x) in enumerate(arcs):
            for d, y in arcs[i + 1 :]:
                yield from ((head + c + rest, head + d + rest) for rest in replaced(x, y))
        if b is not None:
            for d, y in others[b].items():
                yield from ((head + rest, head + d + rest) for rest in inserted(a, y))
        for c, x in arcs:
            waiting.append((head + c, x, others[b].get(c) if b is not None else None))


def _partition(head: Column, tail: Column, size: Column, is_long: Column, window: Column) -> Column:
    return F.struct(
        head.alias("head"), tail.alias("tail"), size.alias("size"), is_long.alias("is_long"), window.alias("window")
    )


def _narrowed(dealt: DataFrame) -> DataFrame:
    """Each row of ``dealt`` twice: the edit may lie in the second or in the first half of its window."""
    head, tail, size, is_long, window = map(F.col, ["head", "tail", "size", "is_long", "window"])
    half = F.floor(size / 2).cast("int")
    extra = is_long.cast("int")  # a longer word has its additional character in the window
    halves = F.array(
        _partition(
            F.concat(head, F.substring(window, F.lit(1), half)), tail, size - half, is_long,
            F.substring(window, half + 1, size + 1),
        ),
        _partition(
            head, F.concat(F.substring(window, half + extra + 1, size + 1), tail), half, is_long,
            F.substring(window, F.lit(1), half + extra),
        ),
    )
    return dealt.select(F.explode(halves).alias("p")).select("p.*")


PARTITION = ["head", "tail", "size"]


def partitions(words: DataFrame, limit: int = PARTITION_WORDS) -> DataFrame:
    """``(head, tail, size, is_long, window)``: each word in all partitions where it may meet a near word.

    A partition holds words of one length, and words longer by one.  Any two
    words one edit apart share at least one partition.  Windows start at half a
    word and are halved again where they are wide or over ``limit`` words share a partition.
    """
    word, size = F.col("word"), F.length("word")
    whole = [_partition(F.lit(""), F.lit(""), size - extra, F.lit(bool(extra)), word) for extra in (0, 1)]
    dealt = words.select(F.explode(F.array(*whole)).alias("p")).select("p.*")
    dealt = stored(_narrowed(dealt), "word-windows")
    ready = None
    while True:
        sizes = dealt.groupBy(*PARTITION).agg(F.count("*").alias("n"), F.min("is_long").alias("only_long")).filter("n > 1 AND NOT only_long")
        # A window of one character can't be narrowed; its partition has no more words than there are letters.
        fits = ((F.col("n") <= limit) & (F.col("size") <= PARTITION_WINDOW)) | (F.col("size") <= 1)
        counted = stored(dealt.join(sizes, PARTITION), "word-partitions")
        small = counted.filter(fits).select(dealt.columns)
        ready = small if ready is None else ready.union(small)
        large = counted.filter(~fits)
        if large.isEmpty():
            return ready
        dealt = stored(_narrowed(large), "word-windows")


def _pairs_of_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Composes the machines of each partition; its rows come sorted and may span batches."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    left, right = [], []

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], names=["a", "b"])

    for (head, tail, _), group in groupby(rows, key=lambda row: row[:3]):
        sides = [], []
        for *_, is_long, window in group:
            sides[is_long].append(window)
        for a, b in accepted_pairs(*sides):
            left.append(head + a + tail)
            right.append(head + b + tail)
        if len(left) > 50_000:
            yield found()
            left.clear()
            right.clear()
    yield found()


def near_pairs(words: DataFrame, limit: int = PARTITION_WORDS) -> DataFrame:
    """``(a, b)``: every two of the distinct ``words (word)`` that are one edit apart, once."""
    order = [*PARTITION, "is_long", "window"]
    return (
        partitions(words, limit)
        .select(*order)
        .repartition(*PARTITION)
        .sortWithinPartitions(*order)
        .mapInArrow(_pairs_of_partitions, "a string, b string")
        .distinct()
    )


def variant_forms(words: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """``(word, n, n_near, form, form_n)`` for a vocabulary ``(word, n)``.

    The form is the commonest near word, the first in code-point order among
    equally common ones, if it is at least ``factor`` times as common.
    """
    pairs = stored(near_pairs(words.select("word")), "near-words")
    both = pairs.union(pairs.select("b", "a"))
    best = F.min(F.struct((-F.col("n")).alias("n"), F.col("b").alias("word")))
    near = (
        both.join(words.select(F.col("word").alias("b"), "n"), "b")
        .groupBy(F.col("a").alias("word"))
        .agg(F.count("*").alias("n_near"), best.alias("best"))
    )
    common = -F.col("best.n") >= factor * F.col("n")
    return words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.word")).alias("form"),
        F.when(common, -F.col("best.n")).alias("form_n"),
    )


def with_roots(forms: DataFrame) -> DataFrame:
    """Adds ``root``: the word at the end of the chain of forms, the word itself if it has none.

    Counts grow along a chain, so it has an end.  Each step doubles the links followed.
    """
    links = stored(forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "word-links")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = links.join(further, "root", "left")
        if step.filter("next IS NOT NULL").isEmpty():
            break
        links = stored(step.select("word", F.coalesce("next", "root").alias("root")), "word-links")
    return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def document_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, some of which lose a character first."""
    runs = text_runs(read_table(spark, base_dir, "documents"))
    words = stored(vocabulary(runs.select(damage(F.col("doc_id"), F.col("word")).alias("word"))), "vocabulary")
    return with_roots(stored(variant_forms(words), "word-forms")).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )
