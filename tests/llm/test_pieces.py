import hashlib
import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tripmart.llm import pieces

# Made-up texts with odd white space, markers, controls and characters outside the vocabulary.
PARTS = ["a", "Straße", " ", "  ", "\n", "\t", "▁", " ", "日本語", "🙂", "é", "<s>", "<unk>", "<0x0A>", "\x00", "'s", "12.5", "the", ".", "?!", ":", "²", "x\ny", " ", "ﬁ"]


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())


def ids_of(table, text):
    return list(memoryview(table.encode([text])[0]).cast("i"))


def test_ids_equal_the_library_on_random_texts(model):
    table, rng = pieces.WordTable(model), random.Random(3)
    assert table.cuts
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30))) for _ in range(20_000)]
    for text in texts:
        ids = model.encode(text)
        assert ids_of(table, text) == ids, repr(text)
        assert table.decode(ids) == model.decode(ids), repr(text)
    for _ in range(5000):
        ids = [rng.choice([0, 1, 2, 13, 35, 230, 28705, rng.randrange(32_000)]) for _ in range(rng.randint(0, 8))]
        assert table.decode(ids) == model.decode(ids), ids


def test_text_of_many_lines_without_spaces(model):
    text = "\n".join(f"line{i % 50}." for i in range(100_000))
    assert ids_of(pieces.WordTable(model), text) == model.encode(text)


def test_word_table_stays_bounded(model, monkeypatch):
    monkeypatch.setattr(pieces, "TABLE_BYTES", 10_000)
    table = pieces.WordTable(model)
    for start in range(0, 5000, 20):
        text = " ".join(f"word{i}" for i in range(start, start + 20)) + " " + "y" * 500
        assert ids_of(table, text) == model.encode(text)
        assert table.size == sum(pieces.ENTRY_BYTES + len(w) + len(ids) for w, ids in table.ids.items()) < 30_000


def test_documents_round_trip(spark, documents, no_documents, as_folder, model):
    got = {r.doc_id: tuple(r)[1:] for r in pieces.document_pieces(spark, as_folder(documents)).collect()}
    for r in documents.collect():
        ids = model.encode(r.text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), model.decode(ids))]
        assert got[r.doc_id] == (len(ids), *digests)
    named = no_documents.withColumn("ids", F.lit(1))
    assert pieces.encoded_documents(named, pieces.default_model()).count() == 0
    assert os.path.exists(pieces.default_model())
