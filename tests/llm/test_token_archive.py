import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripmart.llm import token_archive as ta


def test_word_table_equals_the_tokenizer():
    plain, words, rng = Tokenizer.from_file(ta.default_tokenizer()), ta.WordTable(ta.default_tokenizer()), random.Random(4)
    # Made-up texts with odd white space, controls and special strings.
    parts = ["Ring", "ΣΑΣ", " ", "\n", "\t", " ", "日本", "🙂", "́", "'s", "12.5", "<|endoftext|>", "\x1c", "Größe", "ÀÉ", ".", "?!", "ª", "µ", "İ", "ﬁ", " ", "!?"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 20)))
        assert np.frombuffer(words.encode(text), "<u2").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("size", [0, 1, 1023, 1024, 131_072, 400_001])
def test_block_round_trip_and_single_parts(size):
    rng = np.random.default_rng(size)
    ids = np.minimum(rng.geometric(0.01, size), 49_407).astype("<u2")
    frequencies = ta.scaled_frequencies(np.bincount(ids[: size // 2], minlength=49_408))
    assert frequencies.sum() == 1 << 20 and frequencies.min() == 1
    row = dict(zip(("stream", "states", "positions", "sums"), ta.encode_block(ids, frequencies)))
    row |= {"n_ids": size, "file": 0, "block": 0}
    decoder = ta.Decoder(frequencies)
    assert np.array_equal(decoder.block(row), ids)
    if size > 131_072:
        assert np.array_equal(decoder.part(row, 2), ids[262_144:393_216])
        assert len(row["stream"]) < 1.4 * size
        row["stream"] = b"\1\2\3\4" + row["stream"][4:]
        with pytest.raises(ValueError, match="damaged"):
            decoder.block(row)


def test_documents_come_back_in_order(spark, documents, no_documents, as_folder, monkeypatch):
    got = sorted(ta.archived_documents(spark, as_folder(documents)).collect())
    plain, start = Tokenizer.from_file(ta.default_tokenizer()), 0
    for r, (doc_id, text) in zip(got, sorted((d.doc_id, d.text or "") for d in documents.collect()), strict=True):
        ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 1], dtype="<u4")
        assert tuple(r) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table(spark, no_documents, as_folder):
    assert ta.archived_documents(spark, as_folder(no_documents)).count() == 0
