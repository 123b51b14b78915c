"""Toxicity scores from a learned lexicon, misspellings included, read in context.

Terms that mark toxic texts are learned from labelled documents and held in a
trie.  A Levenshtein automaton walks the trie beside each word of a text, so a
word within one edit of a term is found as well.  Each find is weighed by the
words around it: inside quotation marks or next to words of reporting it counts
less than in open abuse.  A logistic curve turns the sum into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tripmart.llm.common import read_table, stored

# The lexicon is fitted on at most this many labelled documents of each class.
SAMPLE_PER_CLASS = 20_000
MAX_TERMS = 5_000
# A term stands in at least this share of the toxic sample, and in so many of its documents.
# ENOUGH_TOXIC_DOCS are enough in a sample of any size, so that rarer languages keep their terms.
MIN_TOXIC_SHARE = 0.01
MIN_TOXIC_DOCS = 3
ENOUGH_TOXIC_DOCS = 8
MIN_WEIGHT = 3.5
# Shorter terms must match exactly.
FUZZY_LENGTH = 5
FUZZY_FACTOR = 0.7
# Misspellings of a term count if at least this share of the texts that hold them is toxic (classes weighed alike).
FUZZY_PRECISION = 0.7
LONGEST_QUOTATION = 40  # words between two marks that belong together
QUOTED_FACTOR = 0.4
REPORTING = frozenset("said says called wrote quote quoted word term slur dit écrit mot sagte schrieb wort dijo escribió palabra".split())
QUOTES = frozenset("\"'“”„«»‘’‹›")
TOKEN = re.compile(r"\w(?:[\w@$!*]*\w)?|[\"“”„«»‹›]")
KNOWN_WORDS = 400_000  # a task's memory of judged words starts anew at this many
COUNTED_WORDS = 100_000  # a task passes its word counts on and starts anew at this many


class Trie:
    """Terms by character, walked beside a Levenshtein automaton for one edit."""

    def __init__(self, terms: dict[str, float]):
        self.terms = terms
        self.root: dict = {}
        # With one edit, the first or the last half of a term stays as it is.
        self.heads = {t[: len(t) // 2] for t in terms if len(t) >= FUZZY_LENGTH}
        self.tails = {t[len(t) // 2 :] for t in terms if len(t) >= FUZZY_LENGTH}
        self.head_sizes, self.tail_sizes = ({len(x) for x in xs} for xs in (self.heads, self.tails))
        for term in terms:
            node = self.root
            for char in term:
                node = node.setdefault(char, {})
            node[""] = term

    def near(self, word: str) -> str | None:
        """The heaviest term within one edit of ``word`` (an exact one first)."""
        if word in self.terms:
            return word
        if not any(word[:n] in self.heads for n in self.head_sizes) and not any(
            word[-n:] in self.tails for n in self.tail_sizes
        ):
            return None
        found = []
        # A state is a set of (position in word, edits so far), as in the automaton of the word.
        stack = [(self.root, frozenset({(0, 0), (1, 1)}))]
        while stack:
            node, state = stack.pop()
            for char, child in node.items():
                if char == "":
                    if len(child) >= FUZZY_LENGTH and any(len(word) - at + edits <= 1 for at, edits in state):
                        found.append(child)
                    continue
                after = set()
                for at, edits in state:
                    if at < len(word) and word[at] == char:
                        after.add((at + 1, edits))
                        if edits == 0:
                            after.add((at + 2, 1))  # the next character of the word is extra
                    if edits == 0:
                        after |= {(at, 1), (at + 1, 1)}  # a character is missing, or another stands here
                after = {x for x in after if x[0] <= len(word)}
                if after:
                    stack.append((child, frozenset(after)))
        return max(found, key=lambda t: (self.terms[t], t), default=None)


@dataclass(frozen=True)
class Model:
    """Term weights (log odds) and the logistic curve over a text's summed evidence.

    ``exact`` names terms with harmless neighbours, which count only as they are written.
    """

    terms: tuple[tuple[str, float], ...]
    slope: float
    offset: float
    exact: frozenset[str] = frozenset()


class Scorer:
    def __init__(self, model: Model):
        self.model = model
        self.trie = Trie(dict(model.terms))
        self.known: dict[str, str | None] = {}

    def term(self, word: str) -> str | None:
        if word not in self.known:
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            term = self.trie.near(word)
            self.known[word] = None if term != word and term in self.model.exact else term
        return self.known[word]

    @staticmethod
    def quotations(tokens: list[str]) -> set[int]:
        """Positions between an opening quotation mark and the next one, which closes it."""
        inside: set[int] = set()
        opened = None
        for at in (i for i, token in enumerate(tokens) if token in QUOTES):
            if opened is not None and at - opened <= LONGEST_QUOTATION:
                inside.update(range(opened + 1, at))
                opened = None
            else:
                opened = at
        return inside

    def evidence(self, text: str | None) -> float:
        """Sum of each found term's weight, once per term, at its least excused place."""
        tokens = TOKEN.findall((text or "").lower())
        known, best, inside = self.known, {}, None
        for i, word in enumerate(tokens):
            term = known[word] if word in known else self.term(word)
            if term is None:
                continue
            if inside is None:
                inside = self.quotations(tokens)
            told = any(x in REPORTING for x in tokens[max(0, i - 3) : i])
            weight = self.trie.terms[term] * (1.0 if word == term else FUZZY_FACTOR)
            weight *= QUOTED_FACTOR if i in inside or told else 1.0
            best[term] = max(best.get(term, 0.0), weight)
        return sum(best.values())

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.model.slope * self.evidence(text) + self.model.offset))))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``(text, toxic)`` of up to ``per_class`` toxic and as many other labelled documents.

    Rows with a NULL label or id are left out.  The choice follows a hash of the id.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    mixed = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.filter("toxic = 1").orderBy(*mixed).limit(per_class).union(
        known.filter("toxic = 0").orderBy(*mixed).limit(per_class)
    )
    # At most 2 * per_class rows of two numbers.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def _words_of(text: str | None) -> set[str]:
    return set(TOKEN.findall((text or "").lower())) - QUOTES


def _misspelling_counts(model: Model):
    """Counts the toxic and clean texts that hold a misspelling of each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)  # its memory of judged words ends with the task

        def misspelled(text: str | None) -> set[str]:
            return {term for word in _words_of(text) if (term := scorer.term(word)) and term != word}

        return _count_by_class(batches, misspelled)

    return count


def _count_by_class(batches: Iterator[pa.RecordBatch], found, most: int = COUNTED_WORDS) -> Iterator[pa.RecordBatch]:
    """``(word, toxic, clean)``: in how many texts of each class ``found`` gives the word.

    A word comes once for about every ``most`` words counted, which bounds a
    task's memory, so its counts are still to be added up.
    """
    counts = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            counts[toxic].update(found(text.as_py()))
            if len(counts[0]) + len(counts[1]) >= most:
                yield _counted(*counts)
                counts = Counter(), Counter()
    yield _counted(*counts)


def _counted(clean: Counter, toxic: Counter) -> pa.RecordBatch:
    words = list(clean.keys() | toxic.keys())
    columns = [pa.array(words, pa.string()), *[pa.array([c[w] for w in words], pa.int64()) for c in (toxic, clean)]]
    return pa.RecordBatch.from_arrays(columns, names=["word", "toxic", "clean"])


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the lexicon and the curve.  Without toxic labels every text scores near 0."""
    sample = stored(labelled_sample(docs, labels).distinct(), "toxicity-sample")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    weight = F.log(((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1)))
    terms = (
        sample.mapInArrow(lambda batches: _count_by_class(batches, _words_of), "word string, toxic long, clean long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(F.col("toxic") >= min(ENOUGH_TOXIC_DOCS, max(MIN_TOXIC_DOCS, MIN_TOXIC_SHARE * toxic)))
        .select("word", weight.alias("weight"))
        .filter(F.col("weight") >= MIN_WEIGHT)
        .orderBy(F.desc("weight"), "word")
        .limit(MAX_TERMS)
        .collect()
    )
    weights = tuple((r.word, r.weight) for r in terms)
    misspelled = sample.mapInArrow(_misspelling_counts(Model(weights, 1.0, 0.0)), "word string, toxic long, clean long")
    per_clean = toxic / max(1, clean)
    harmless = (
        misspelled.groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), (F.sum("clean") * per_clean).alias("clean"))
        # An unseen misspelling starts from a share just above the limit.
        .filter((F.col("toxic") + 1) / (F.col("toxic") + F.col("clean") + 1.2) < FUZZY_PRECISION)
        .collect()
    )
    plain = Model(weights, 1.0, 0.0, frozenset(r.word for r in harmless))

    @arrow_udf("double")
    def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(plain)
        for texts in batches:
            yield pa.array([scorer.evidence(t.as_py()) for t in texts], pa.float64())

    # At most 2 * SAMPLE_PER_CLASS pairs of numbers.
    found = sample.select(evidence("text").alias("x"), "toxic").toPandas()
    slope, offset = _logistic(found["x"].to_numpy(), found["toxic"].to_numpy())
    return Model(plain.terms, slope, offset, plain.exact)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, with a weak pull to (1, -3) that settles separable cases."""
    at, prior = np.array([1.0, -3.0]), np.array([1.0, -3.0])
    inputs = np.stack([np.minimum(x, 20.0), np.ones(len(x))], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ at, -30, 30)))
        slope = inputs.T @ (p - y) + 0.5 * (at - prior)
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.5 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        at = at - np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-9:
            break
    return float(max(at[0], 0.05)), float(at[1])


def toxicity(text: Column, model: Model) -> Column:
    """Score of each text between 0 and 1; NULL and empty texts get that of a text without finds."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(model)  # its memory of judged words ends with the task
        for texts in batches:
            yield pa.array([scorer.score(t.as_py()) for t in texts], pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    docs, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), toxicity(F.col("text"), learn(docs, labels.filter(~held_out))).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_civil_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, with all their columns."""
    return docs.filter(toxicity(F.col("text"), learn(docs, labels)) < 0.5)
