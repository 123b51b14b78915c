import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm import word_table

# Made-up parts with odd white space, special strings, combining marks and letters without lower case.
PARTS = ["a", "Word", " ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "　", "é", "̈", ".", "'s", "'S", "?!",
         "Σ", "İ", "ß", "12", "²", "<|endoftext|>", "<|", "日本", "🙂", "—", "\x00", "ﬁ", "don't", "_", "Ⅷ", "‍"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(word_table.default_tokenizer())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_ids_equal_the_library_on_random_texts(library, monkeypatch):
    monkeypatch.setattr(word_table, "TABLE_BYTES", 200_000)
    table, rng = word_table.WordTable(word_table.default_tokenizer()), random.Random(4)
    for _ in range(100):
        texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 25))) for _ in range(200)]
        for text, ids in zip(texts, table.encode(texts)):
            expected = library.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == expected, repr(text)
            assert table.decode(ids) == library.decode(expected, skip_special_tokens=False)
        assert table.size < 600_000


def test_documents_equal_the_library(spark, documents, no_documents, as_folder, library):
    got = {r.doc_id: tuple(r)[1:] for r in word_table.document_words(spark, as_folder(documents)).collect()}
    for r in documents.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        raw = np.array(ids, dtype="<u4").tobytes()
        text = library.decode(ids, skip_special_tokens=False)
        assert got[r.doc_id] == (len(ids), hashlib.sha256(raw).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    named = no_documents.withColumn("ids", F.lit(1))
    assert word_table.encoded_documents(named, word_table.default_tokenizer()).count() == 0
