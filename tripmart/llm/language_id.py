"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of runs of four characters: letters in lower case,
with a gap for anything between them.  A character takes 16 bits, so a run is a
64-bit number.  Run numbers are kept in sorted arrays, one per length, with the
log probability under every language beside them.

The language with the lowest cross-entropy per character wins.  It is accepted
if that cross-entropy is no higher than nearly all texts of the language have, given their length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tripmart.llm.common import read_table

ORDER = 4
CHAR_BITS = 16
DISCOUNT = 0.75
UNKNOWN = "und"
# Characters handled at once, which bounds a task's memory.
CHUNK = 1 << 20
# Each language is learned from whole documents with about this many characters, drawn from all of
# its documents, so a model's size doesn't grow with the corpus.
TRAINING_CHARS = 8_000_000
# Documents of each language on which its limit of acceptance is set.
CALIBRATION_SAMPLE = 2_000
ACCEPTED_SHARE = 0.995


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The 16-bit character of each code point below 2^18, which has all letters; 0 for non-letters.

    Letters from U+10000 on share the numbers of the surrogates and private characters, which are no letters.
    """
    table = np.zeros(1 << 18, dtype=np.uint16)
    for code in range(len(table) - 1):
        if unicodedata.category(char := chr(code))[0] == "L":
            lower = ord(char.lower()[0])
            table[code] = lower if lower < 1 << 16 else 0xD800 + lower % 0x2000
    return table


def runs(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """``(runs, text)``: the number of each run of four characters, and the text it ends in.

    Each text starts after three gaps and ends in one, so no run reaches into another text.
    Several non-letters in a row are one gap, and a gap after a gap has no run.
    """
    codes = np.frombuffer("".join([f"\0\0\0{t}\0" for t in texts]).encode("utf-32-le", "replace"), dtype="<u4")
    kinds = _letters()[np.minimum(codes, (1 << 18) - 1)]
    text = np.repeat(np.arange(len(texts)), [len(t) + ORDER for t in texts])
    keep = (kinds != 0) | (codes == 0)
    keep[1:] |= kinds[:-1] != 0
    kinds, text = kinds[keep].astype(np.uint64), text[keep]
    numbers = kinds.copy()
    for back in range(1, ORDER):
        numbers[back:] |= kinds[:-back] << np.uint64(CHAR_BITS * back)
    whole = (numbers & np.uint64((1 << 2 * CHAR_BITS) - 1)) != 0
    return numbers[whole], text[whole]


def chunks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about ``CHUNK`` characters; NULL is an empty text."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= CHUNK:
            yield part
            part, size = [], 0
    if part:
        yield part


def count_runs(docs: DataFrame) -> DataFrame:
    """``(lang, run, n)`` over all of ``docs (lang, text)``; runs are signed here, as Spark has no other numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            languages = batch.column(0)
            for lang in languages.unique():
                for part in chunks(batch.column(1).filter(pc.equal(languages, lang))):
                    found = np.unique(runs(part)[0], return_counts=True)
                    old = seen.get(lang.as_py(), (np.empty(0, np.uint64), np.empty(0, np.int64)))
                    keys, place = np.unique(np.concatenate([old[0], found[0]]), return_inverse=True)
                    counts = np.bincount(place, np.concatenate([old[1], found[1]]), len(keys)).astype(np.int64)
                    seen[lang.as_py()] = keys, counts
        for lang, (keys, counts) in seen.items():
            columns = [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "run", "n"])

    counted = docs.select("lang", "text").dropna().mapInArrow(run, "lang string, run long, n long")
    return counted.groupBy("lang", "run").agg(F.sum("n").alias("n"))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Counts:
    """One language's runs of 1 to 4 characters in sorted arrays, with what Kneser-Ney needs of each context."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.levels = []
        for length in range(ORDER, 0, -1):
            contexts, start = np.unique(keys >> np.uint64(CHAR_BITS), return_index=True)
            followers = np.diff(np.append(start, len(keys)))
            self.levels.append((keys, counts, contexts, np.add.reduceat(counts, start), followers))
            # A shorter run counts once for each different character before it.
            keys, counts = np.unique(keys & np.uint64((1 << CHAR_BITS * (length - 1)) - 1), return_counts=True)

    def probability(self, wanted: np.ndarray, level: int = 0) -> np.ndarray:
        """Interpolated probability of each run's last character after the others."""
        if level == ORDER:
            return np.full(len(wanted), 1 / (1 << CHAR_BITS))
        keys, counts, contexts, totals, followers = self.levels[level]
        at, known = _find(keys, wanted)
        above = np.where(known, np.maximum(counts[at] - DISCOUNT, 0), 0)
        context, seen = _find(contexts, wanted >> np.uint64(CHAR_BITS))
        shorter = self.probability(wanted & np.uint64((1 << CHAR_BITS * (ORDER - level - 1)) - 1), level + 1)
        return np.where(seen, (above + DISCOUNT * followers[context] * shorter) / totals[context], shorter)


@dataclass
class Model:
    """Counts of each language, and log probabilities of all runs seen in any of them."""

    languages: list[str]
    counts: list[Counts]
    # Of each language: mean cross-entropy, and the accepted excess at one character.
    limits: np.ndarray | None = None
    keys: np.ndarray = field(init=False)
    table: np.ndarray = field(init=False)

    def __post_init__(self):
        self.keys = np.unique(np.concatenate([c.levels[0][0] for c in self.counts] or [np.zeros(1, np.uint64)]))
        self.table = self.logs(self.keys)

    def logs(self, wanted: np.ndarray) -> np.ndarray:
        logs = np.zeros((len(wanted), len(self.counts)), dtype=np.float32)
        for i, counts in enumerate(self.counts):
            logs[:, i] = np.log(counts.probability(wanted))
        return logs

    def cross_entropy(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(bits, n)``: nats per run under each language, and the number of runs, for each text."""
        found, text = runs(texts)
        n = np.bincount(text, minlength=len(texts))
        at, known = _find(self.keys, found)
        logs = self.table[at]
        if not known.all():
            new, place = np.unique(found[~known], return_inverse=True)
            logs[~known] = self.logs(new)[place]
        total = np.zeros((len(texts), len(self.languages)))
        if len(found):
            some = np.flatnonzero(n)
            total[some] = np.add.reduceat(logs, (np.cumsum(n) - n)[some], axis=0, dtype=np.float64)
        return -total / np.maximum(n, 1)[:, None], n


def identify(text: Column, model: Model) -> Column:
    """A struct ``(lang, score, cross_entropy, accepted)`` for each text.

    ``lang`` is the nearest language, also where it is not accepted.  NULL
    texts and those without a letter get ``und``, score 0 and no acceptance.
    ``score`` is the share of the nearest language among all by likelihood,
    taken over at most 30 characters so that long texts keep a graded score.
    """

    @arrow_udf("lang string, score double, cross_entropy double, accepted boolean")
    def run(texts: pa.Array) -> pa.Array:
        columns: list[list] = [[], [], [], []]
        for part in chunks(texts):
            entropy, n = model.cross_entropy(part)
            if not model.languages:
                entropy = np.zeros((len(part), 1))
            best = entropy.argmin(axis=1)
            lowest = entropy[np.arange(len(part)), best]
            score = 1 / np.exp(-(entropy - lowest[:, None]) * np.minimum(n, 30)[:, None]).sum(axis=1)
            known = (n > 0) & bool(model.languages)
            accepted = known.copy()
            if model.limits is not None:
                mean, excess = model.limits[best].T
                accepted &= (lowest - mean) * np.sqrt(n) <= excess
            columns[0] += [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            columns[1] += np.where(known, score, 0.0).tolist()
            columns[2] += [x if k else None for x, k in zip(lowest.tolist(), known)]
            columns[3] += accepted.tolist()
        types = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
        names = ("lang", "score", "cross_entropy", "accepted")
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return run(text)


def _drawn(docs: DataFrame, share: str, seed: int) -> DataFrame:
    """Rows drawn by a hash of their contents, as many as the column ``share`` (0 to 1) says."""
    return docs.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1_000_000)) < F.col(share) * 1_000_000)


def learn(docs: DataFrame) -> Model:
    """Fit models and limits of acceptance on samples of ``docs (doc_id, lang, text)``, drawn per language."""
    docs = docs.select("doc_id", "lang", "text").dropna(subset=["lang", "text"])
    sizes = docs.groupBy("lang").agg(F.sum(F.length("text")).alias("chars"), F.count("*").alias("docs"))
    shares = sizes.select(
        "lang",
        F.least(F.lit(1.0), TRAINING_CHARS / F.greatest("chars", F.lit(1))).alias("learned"),
        F.least(F.lit(1.0), CALIBRATION_SAMPLE / F.col("docs")).alias("checked"),
    )
    docs = docs.join(F.broadcast(shares), "lang")
    # At most as many runs per language as its sample has characters.
    counted = count_runs(_drawn(docs, "learned", 1)).toPandas()
    fitted = {}
    for lang, found in counted.groupby("lang"):
        keys = found["run"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        fitted[lang] = Counts(keys[order], found["n"].to_numpy(np.int64)[order])
    model = Model(list(fitted), list(fitted.values()))
    if not fitted:
        return model
    scored = _drawn(docs, "checked", 2).select("lang", identify(F.col("text"), model).alias("x"), F.length("text").alias("n"))
    found = scored.select("lang", F.col("x.lang").alias("nearest"), "x.cross_entropy", "n").toPandas()
    # Chosen here, as Spark would test this before drawing the sample and so score every document.
    found = found[found["nearest"] == found["lang"]]
    limits = np.full((len(fitted), 2), np.inf)
    for i, lang in enumerate(fitted):
        own = found[found["lang"] == lang]
        if len(own):
            mean = np.average(own["cross_entropy"], weights=own["n"])
            excess = (own["cross_entropy"] - mean) * np.sqrt(own["n"])
            limits[i] = mean, max(0.0, np.quantile(excess, ACCEPTED_SHARE))
    model.limits = limits
    return model


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("x"))
    return found.select("doc_id", "held_out", F.col("x.lang").alias("lang_pred"), "x.score", "x.cross_entropy", "x.accepted")
