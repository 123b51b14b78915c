"""Store token ids in files compressed by a range asymmetric numeral system.

Ids are coded with one static frequency table that all blocks share.  A block
holds the ids of whole documents, dealt in turn to interleaved coders that
share one stream of 32-bit words.  Blocks don't depend on each other, and each
has checkpoints (coder states and stream position) from which its parts can be
decoded side by side, and a checksum per part.

An archive is a folder with two Parquet tables: ``frequencies`` (one row with
the table) and ``blocks`` (one row per block).  Parquet carries the coded bytes
so that any store Spark can write to can hold an archive, and a failed task
leaves nothing behind.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.config import fresh_dir
from tripmart.llm.common import read_table, running_total, stored

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
LANES = 2048
SCALE_BITS = 20  # frequencies sum to 2^20, which leaves room for each of 49,408 ids
LOW = np.uint64(1 << 31)  # a coder's state stays between 2^31 and 2^63
STEPS = 64  # ids of each coder between two checkpoints
BLOCK_IDS = 1 << 19
# A task's word table starts anew at this many entries; longer words aren't remembered.
TABLE_WORDS = 800_000
LONGEST_KEPT = 64
# Marks that no special string of the vocabulary holds.
MARKS = "!\"#$%&'()*+,-./:;=?@[\\]^_`{}~"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTable(dict):
    """Ids of each distinct word as bytes, two for each id.  The tokenizer drops white space, so words stand alone.

    Punctuation behind a word and capital letters are taken off first, as most
    words are new only by these.  A plain word then goes straight to the
    vocabulary's merges.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.characters = _byte_characters()
        # True if letters form one unit, are lowered, and punctuation behind them is a unit of its own.
        units = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str("Aé9?!"))
        self.simple = [u for u, _ in units] == [self._shown("aé"), "9", "?!"]

    def _shown(self, word: str) -> str:
        return word.encode().decode("latin-1").translate(self.characters)

    def __missing__(self, word: str) -> bytes:
        plain = False
        if self.simple:
            core = word.rstrip(MARKS)
            if core != word and core[-1:].isalnum() and core[-1] < "\u0100":
                return self[core] + self[word[len(core) :]]
            if plain := word.isalpha() and max(word) < "\u0100":
                if (lower := word.lower()) != word:
                    return self[lower]
        if plain:
            found = [t.id for t in self.merges.tokenize(self._shown(word))]
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        ids = struct.pack(f"<{len(found)}H", *found)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= TABLE_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def _words(path: str) -> WordTable:
    return WordTable(path)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to sum to 2^20 with at least 1 for every id, so that any id can be coded."""
    room = (1 << SCALE_BITS) - len(counts)
    share = counts / max(1, counts.sum()) * room
    scaled = np.floor(share).astype(np.int64) + 1
    scaled[np.argsort(-counts, kind="stable")[0]] += (1 << SCALE_BITS) - scaled.sum()
    return scaled.astype(np.uint64)


def encode_block(ids: np.ndarray, frequencies: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """``(stream, states, positions, checksums)`` of one block of ids.

    Id i belongs to coder i mod LANES.  The coders run backwards, so that
    decoding runs forwards; the states at the start of each part are its
    checkpoint.
    """
    starts = np.cumsum(frequencies) - frequencies
    highest = frequencies << np.uint64(63 - SCALE_BITS)
    state = np.full(LANES, LOW, dtype=np.uint64)
    rows = -(-len(ids) // LANES)
    words, states, sizes = [], [], []
    written = 0
    for row in range(rows - 1, -1, -1):
        symbols = ids[row * LANES : (row + 1) * LANES]
        x = state[: len(symbols)]
        f = frequencies[symbols]
        full = x >= highest[symbols]
        if full.any():
            out = x[full]
            words.append(out.astype("<u4"))
            written += len(out)
            x[full] = out >> np.uint64(32)
        quotient = x // f
        state[: len(symbols)] = (quotient << np.uint64(SCALE_BITS)) + (x - quotient * f) + starts[symbols]
        if row % STEPS == 0:
            states.append(state.astype("<u8").tobytes())
            sizes.append(written)
    part = STEPS * LANES
    sums = [zlib.crc32(ids[a : a + part].astype("<u4").tobytes()) for a in range(0, len(ids), part)]
    stream = np.concatenate(words[::-1]) if words else np.empty(0, dtype="<u4")
    positions = written - np.array(sizes[::-1], dtype="<u8")
    return stream.tobytes(), b"".join(states[::-1]), positions.tobytes(), np.array(sums, dtype="<u4").tobytes()


class Decoder:
    """Decodes parts of blocks coded with one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies
        self.starts = np.cumsum(frequencies) - frequencies
        self.symbols = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))

    def part(self, block: dict, number: int) -> np.ndarray:
        """Ids of one part of ``block``, from its own checkpoint alone."""
        size = min(STEPS * LANES, block["n_ids"] - number * STEPS * LANES)
        stream = np.frombuffer(block["stream"], dtype="<u4")
        at = int(np.frombuffer(block["positions"], dtype="<u8")[number])
        state = np.frombuffer(block["states"], dtype="<u8")[number * LANES : (number + 1) * LANES].copy()
        ids = np.empty(size, dtype=np.uint32)
        mask = np.uint64((1 << SCALE_BITS) - 1)
        for row in range(0, size, LANES):
            width = min(LANES, size - row)
            x = state[:width]
            slot = x & mask
            symbols = self.symbols[slot]
            ids[row : row + width] = symbols
            x = self.frequencies[symbols] * (x >> np.uint64(SCALE_BITS)) + slot - self.starts[symbols]
            low = np.flatnonzero(x < LOW)
            x[low] = (x[low] << np.uint64(32)) | stream[at : at + len(low)]
            at += len(low)
            state[:width] = x
        if zlib.crc32(ids.astype("<u4").tobytes()) != np.frombuffer(block["sums"], dtype="<u4")[number]:
            raise ValueError(f"part {number} of block {block['block']} in file {block['file']} is damaged")
        return ids

    def block(self, block: dict) -> np.ndarray:
        parts = range(-(-block["n_ids"] // (STEPS * LANES)))
        return np.concatenate([self.part(block, i) for i in parts]) if parts else np.empty(0, dtype=np.uint32)


_BLOCKS = (
    "file int, block int, n_ids long, doc_ids array<long>, doc_sizes array<long>, "
    "stream binary, states binary, positions binary, sums binary"
)


def tokenize(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, ids)``: ids as little-endian 16-bit bytes, with the end id behind each document."""
    end = struct.pack("<H", END_ID)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(tokenizer)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                ids = [words.encode(t.as_py()) + end for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    if Tokenizer.from_file(tokenizer).get_vocab_size() > 1 << 16:
        raise ValueError("ids of this vocabulary need more than two bytes")
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def count_ids(tokens: DataFrame, size: int) -> np.ndarray:
    """How often each id occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for part in (batch.column(0).slice(i, 500) for i in range(0, len(batch), 500)):
                total += np.bincount(np.frombuffer(b"".join(part.to_pylist()), dtype="<u2"), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    counts = np.zeros(size, dtype=np.int64)
    # At most one row per id of the vocabulary.
    for row in tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    return counts


def write_archive(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Write the ids of all ``docs`` to ``path``, in ascending order of ``doc_id``.

    A NULL text has only its end id; NULL ids come first.
    """
    spark = docs.sparkSession
    tokens = stored(tokenize(docs, tokenizer), "token-ids")
    size = Tokenizer.from_file(tokenizer).get_vocab_size()
    frequencies = scaled_frequencies(count_ids(tokens, size))
    spark.createDataFrame([(frequencies.astype("<u4").tobytes(),)], "frequencies binary").coalesce(1).write.parquet(f"{path}/frequencies")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, sizes, parts, number, held = [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), dtype="<u2")
            row = [number, len(ids), list(names), list(sizes), *encode_block(ids, frequencies)]
            return pa.RecordBatch.from_pylist([dict(zip(fields.names, row))], schema=fields)

        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                parts.append(ids.as_py())
                sizes.append(len(parts[-1]) // 2)
                held += sizes[-1]
                if held >= BLOCK_IDS:
                    yield block()
                    names, sizes, parts, number, held = [], [], [], number + 1, 0
        if names:
            yield block()

    integers = pa.list_(pa.int64())
    fields = pa.schema(
        [("block", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", integers), ("doc_sizes", integers)]
        + [(x, pa.binary()) for x in ("stream", "states", "positions", "sums")]
    )
    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = ordered.mapInArrow(run, _BLOCKS.removeprefix("file int, "))
    blocks.select(F.spark_partition_id().alias("file"), "*").write.parquet(f"{path}/blocks")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)``: each document's ids, as little-endian 32-bit bytes, and the number of ids before it."""
    frequencies = np.frombuffer(spark.read.parquet(f"{path}/frequencies").first().frequencies, dtype="<u4").astype(np.uint64)
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    starts = running_total(
        blocks.select("file", "block", "n_ids", F.lit(0).alias("all")), F.col("n_ids"), ["all"], ["file"], ["block"], "start"
    ).select("file", "block", "start")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(frequencies)
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                ids = decoder.block(row).astype("<u4").tobytes()
                ends = np.cumsum([0, *row["doc_sizes"]])
                texts = [ids[4 * a : 4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + ends[:-1]),
                        pa.array(texts, pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    return blocks.join(starts, ["file", "block"]).mapInArrow(run, "doc_id long, start long, ids binary")


def archived_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' ids to an archive and read back each one's place, length and checksum."""
    path = fresh_dir(spark, "token-archive")
    write_archive(read_table(spark, base_dir, "documents"), path, tokenizer or default_tokenizer())

    return read_archive(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
