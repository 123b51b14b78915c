import re

import pytest
from pyspark.sql import functions as F

from tripmart.llm import mixing


def brute_targets(sizes, weights=(5, 2, 1), repeats=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, closed = sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in closed]
        share = total - sum(closed.values())
        target = {s: share * weight[s] / sum(weight[x] for x in rest) for s in rest}
        over = [s for s in rest if target[s] > repeats * sizes[s] + 1e-9]
        if not over:
            return closed | target
        closed |= {s: repeats * sizes[s] for s in over}


def test_targets_and_words_taken(spark, documents, as_folder):
    folder = as_folder(documents)
    got = mixing.mixed_documents(spark, folder).collect()
    source = {r.doc_id: r.source for r in documents.collect()}
    size = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in documents.collect()}
    assert {r.doc_id: r["size"] for r in got} == size
    by_source = {s: sum(size[d] for d in size if source[d] == s) for s in set(source.values())}
    want = brute_targets(by_source)
    for r in got:
        assert r.source_size == by_source[source[r.doc_id]]
        assert abs(r.target - want[source[r.doc_id]]) < 1e-6
        assert 0 <= r.taken <= 3 * r["size"]
    for s, target in want.items():
        taken = sum(r.taken for r in got if source[r.doc_id] == s)
        assert abs(taken - target) <= 2 * max(size[d] for d in size if source[d] == s)
    assert sorted(got) == sorted(mixing.mixed_documents(spark, folder).collect())


@pytest.mark.parametrize("few_sources", [0, 100])
def test_copies_follow_the_running_total_across_blocks(spark, monkeypatch, few_sources):
    monkeypatch.setattr(mixing, "ROWS_PER_BLOCK", 50)
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", few_sources)
    rows = [(i, f"s{i % 4}", i % 97) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int").withColumn("copies", F.lit("own"))
    got = mixing.mix_sources(docs)
    assert got.select("row.*").columns == docs.columns
    for r in got.groupBy("row.source").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("n"), F.max("target").alias("t"), F.max("source_size").alias("s")
    ).collect():
        assert abs(r["copies"] - r["n"] * r["t"] / r["s"]) <= 1


def test_mixed_corpus_repeats_rows(documents, no_documents):
    mixed = mixing.repeat_documents(documents)
    assert mixed.columns == documents.columns
    most = mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0]
    assert most <= 3
    assert mixing.repeat_documents(no_documents).count() == 0
