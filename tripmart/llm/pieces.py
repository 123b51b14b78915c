"""Encode texts into SentencePiece ids and decode them, one distinct word at a time.

The model's pieces hold a white-space marker only at their start, so no piece
crosses from one marked word into the next and each word's ids are the same
wherever it stands.  Each Python worker keeps a table of distinct marked words;
each is segmented once for it and its ids are put back at all its positions.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import read_table, text_slices

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"
MARKS = ".,!?;:"
# The table is dropped once its words and ids take about this much memory.
TABLE_BYTES = 64 << 20
ENTRY_BYTES = 220  # memory of an entry beside its characters and ids
_MARKED_WORD = re.compile(" +[^ ]*")
_LINE = re.compile("\n?[^\n]+|\n")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _piece_bytes(model: sentencepiece.SentencePieceProcessor, piece: int) -> bytes:
    """What a piece stands for, or a byte that is never valid where only the model can tell."""
    if model.is_control(piece) or model.is_unknown(piece) or model.is_unused(piece):
        return b"\xff"
    text = model.id_to_piece(piece)
    if model.is_byte(piece):
        value = bytes([int(text[1:-1], 16)])
        return b"\xff" if value == b" " else value
    return text.replace(MARKER, " ").encode()


class WordTable:
    """Ids, as bytes, of each distinct word with the spaces before it."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any(re.search(f"[^{MARKER}]{MARKER}", p) for p in pieces) or model.normalize("a \u00a0") != f"{MARKER}a{MARKER}\u00a0":
            raise ValueError("pieces of this model cross words, or it rewrites texts; words can't be segmented alone")
        self.model = model
        # True if no piece holds a line end, or a letter and a mark behind it: words can be cut there.
        self.cuts = not any("\n" in p or any(a.isalpha() and b in MARKS for a, b in zip(p, p[1:])) for p in pieces)
        self.texts = [_piece_bytes(model, i) for i in range(len(pieces))]
        # The model puts a marker before a text; behind this word, spaces keep their number.
        self.before = "a"
        self.skip = len(model.encode(self.before))
        self.ids: dict[str, bytes] = {}
        self.size = 0

    def _parts(self, word: str) -> list[str]:
        """``word`` cut before line ends and before the marks behind letters."""
        parts = []
        for line in _LINE.findall(word) if "\n" in word else (word,):
            core = line.rstrip(MARKS)
            parts += [core, line[len(core) :]] if core != line and core[-1:].isalpha() else [line]
        return parts

    def _add(self, words: list[str], ids: list[bytes]) -> None:
        self.ids.update(zip(words, ids))
        self.size += ENTRY_BYTES * len(words) + sum(map(len, words)) + sum(map(len, ids))

    def learn(self, words: set[str]) -> None:
        """Segments the words that the table lacks, each distinct part of them once."""
        if self.size > TABLE_BYTES:
            self.ids, self.size = {}, 0
        new = words.difference(self.ids)
        joined = {w: p for w in new if not w[-1].isalpha() or "\n" in w if len(p := self._parts(w)) > 1} if self.cuts else {}
        single = list(new.difference(joined).union(*joined.values()).difference(self.ids))
        found = self.model.encode([self.before + part for part in single], num_threads=1)
        self._add(single, [array("i", ids[self.skip :]).tobytes() for ids in found])
        self._add(list(joined), [b"".join(map(self.ids.__getitem__, parts)) for parts in joined.values()])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        marked = [_MARKED_WORD.findall(" " + text.replace(MARKER, " ")) if text else [] for text in texts]
        self.learn(set().union(*marked))
        return [b"".join(map(self.ids.__getitem__, words)) for words in marked]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, joined from the text of each piece."""
        try:
            text = b"".join(map(self.texts.__getitem__, ids)).decode()
        except UnicodeDecodeError:  # special pieces, or bytes that make no character
            return self.model.decode(ids)
        return text.removeprefix(" ")


@lru_cache(maxsize=1)
def _table(path: str) -> WordTable:
    return WordTable(sentencepiece.SentencePieceProcessor(model_file=path))


def encoded_documents(docs: DataFrame, model: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row of ``docs``, without begin or end ids.

    NULL and empty texts have no ids.  ``model`` is a path that every executor can open.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model)
        for doc_ids, texts in text_slices(batches):
            found = table.encode(texts)
            ends = np.cumsum([0] + [len(x) // 4 for x in found]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))
            decoded = pa.array([table.decode(memoryview(x).cast("i").tolist()) for x in found], pa.string())
            yield pa.RecordBatch.from_arrays([doc_ids, ids, decoded], names=["doc_id", "ids", "decoded"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def document_pieces(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """Number of ids and digests of ids and decoded text for every document."""
    coded = encoded_documents(read_table(spark, base_dir, "documents"), model or default_model())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
