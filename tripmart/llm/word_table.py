"""Encode texts into byte-pair ids and decode them through a table of distinct words.

The vocabulary's white space ends every unit, so a word's ids are the same
wherever it stands.  Texts are split into words, each distinct word is encoded
once for a table, and its ids are put back at all its positions.  Decoding
looks up the piece of each id.

Each Python worker keeps its own table and drops it at a fixed size, so no text
leaves its task and a lost executor costs only the texts it was working on.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripmart.llm.common import read_table, text_slices

TOKENIZER_FILE = "word_bpe_49k.json"
# Shows each byte as a character, as byte-level vocabularies do.
SHOWN = ByteLevel(add_prefix_space=False, use_regex=False)
# The table is dropped once its words and ids take about this much memory.
TABLE_BYTES = 96 << 20
ENTRY_BYTES = 200  # memory of an entry beside its characters and ids
# ASCII punctuation that may follow a word and then is a unit of its own.
MARKS = "!\"#$%&'()*+,-./:;=?@[\\]^_`{}~"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordTable:
    """Ids of distinct words, as little-endian 32-bit numbers, and the piece of every id."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.decoder is not None or self._encode("a b") != self._encode("a") + self._encode("b"):
            raise ValueError("this vocabulary has units that cross white space, or a decoder of its own")
        # True if bytes are shown as characters, case doesn't matter, and punctuation behind a word is a unit of its own.
        normal = self.tokenizer.normalizer.normalize_str("A\u00e9?!")
        self.plain = [u for u, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)] == [SHOWN.pre_tokenize_str("a\u00e9")[0][0], "?!"]
        self.pieces = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.ids: dict[str, bytes] = {}
        self.size = 0

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _add(self, word: str, ids: bytes) -> bytes:
        self.ids[word] = ids
        self.size += ENTRY_BYTES + len(word) + len(ids)
        return ids

    def _unit(self, word: str) -> bytes:
        """Ids of a word or of the punctuation behind it, encoded once."""
        found = self.ids.get(word)
        if found is not None:
            return found
        if self.plain and word.isalpha() and max(word) < "\u0100":
            # Latin letters form one unit, which goes straight to the vocabulary's merges.
            lower = word.lower()
            if lower != word:
                return self._add(word, self._unit(lower))
            (shown, _), = SHOWN.pre_tokenize_str(word)
            return self._add(word, np.array([t.id for t in self.tokenizer.model.tokenize(shown)], dtype="<u4").tobytes())
        return self._add(word, self._encode(word))

    def learn(self, words: set[str]) -> None:
        """Adds the words that the table lacks."""
        if self.size > TABLE_BYTES:
            self.ids, self.size = {}, 0
        for word in words.difference(self.ids):
            core = word.rstrip(MARKS)
            if self.plain and core != word and core[-1:].isalnum() and core[-1] < "\u0100":
                self._add(word, self._unit(core) + self._unit(word[len(core) :]))
            else:
                self._unit(word)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        # Other white space stays inside words; the tokenizer drops it there.
        split = [text.replace("\n", " ").split(" ") for text in texts]
        self.learn(set().union(*split))
        return [b"".join(map(self.ids.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.pieces.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def _table(path: str) -> WordTable:
    return WordTable(path)


def encoded_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row of ``docs``, repeated rows included.

    ``ids`` are little-endian 32-bit numbers; ``decoded`` holds their pieces,
    joined by spaces.  NULL and empty texts have no ids.  ``tokenizer`` is a
    path that every executor can open.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(tokenizer)
        for doc_ids, texts in text_slices(batches):
            ids = table.encode(texts)
            decoded = pa.array(map(table.decode, ids), pa.string())
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(ids, pa.binary()), decoded], names=["doc_id", "ids", "decoded"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def document_words(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number of ids and digests of ids and decoded text for every document."""
    coded = encoded_documents(read_table(spark, base_dir, "documents"), tokenizer or default_tokenizer())
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
