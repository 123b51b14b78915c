import random

from pyspark.sql import functions as F

from tripmart.llm import quartile_digest as qd


def plain_quartiles(text):
    data = text.encode()
    counts = [0] * 256
    for a, b, c in zip(data, data[1:], data[2:]):
        counts[((a + 256 * b + 65536 * c) * 2654435761 & 0xFFFFFFFF) >> 24] += 1
    limits = [sorted(counts)[i] for i in (63, 127, 191)]
    return [sum(c > x for x in limits) for c in counts]


def test_buckets_equal_brute_force(monkeypatch):
    rng = random.Random(11)
    monkeypatch.setattr(qd, "CHUNK", 100)
    for size in (0, 1, 2, 3, 99, 102, 5000):
        text = "".join(rng.choice("abcdé 日") for _ in range(size))
        packed = bytes.fromhex(qd.fingerprint(text))[2:]
        assert [b >> s & 3 for b in packed for s in (0, 2, 4, 6)] == plain_quartiles(text)


def test_likeness_falls_with_the_share_of_changed_text():
    rng = random.Random(12)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(4000)]
    text, other = " ".join(words[:2000]), words[2000:]
    prints = [qd.fingerprint(" ".join(words[: 2000 - n] + other[:n])) for n in (0, 20, 400, 1000, 2000)]
    near = qd.likeness_of([qd.fingerprint(text)] * 5, prints).tolist()
    assert near[0] == 1 and near == sorted(near, reverse=True) and near[1] > 0.85 and near[4] < 0.65


def test_columns_with_missing_values(spark, documents, no_documents):
    pair = documents.select("doc_id", "text", qd.fingerprints(F.col("text")).alias("p"))
    rows = pair.withColumn("same", qd.likeness(F.col("p"), F.col("p"))).withColumn("none", qd.likeness(F.col("p"), F.lit(None).cast("string"))).collect()
    assert all(r.p == qd.fingerprint(r.text) and r.same == 1 and r.none is None for r in rows)
    assert no_documents.select(qd.fingerprints(F.col("text"))).count() == 0
