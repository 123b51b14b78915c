import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tripmart.llm import simhash
from tripmart.llm.components import connected_components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                a1, b1 = find(a), find(b)
                root[max(a1, b1)] = min(a1, b1)
    return {n: find(n) for n in nodes}


def test_every_pair_within_the_radius_shares_a_bucket():
    rng = random.Random(1)
    masks = simhash.covering_masks(3)
    assert len(masks) == 15
    for _ in range(20_000):
        difference = sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
        assert any(m & difference == 0 for m in masks)
    assert all(28 <= (m & (1 << 64) - 1).bit_count() <= 36 for m in masks)


def test_groups_equal_brute_force(spark, documents, as_folder):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.document_groups(spark, as_folder(documents)).collect()}
    prints = {r.doc_id: plain_fingerprint(r.text) for r in documents.collect()}
    groups = plain_groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert got == {d: (f"{p:016x}", groups[d]) for d, p in prints.items()}


@pytest.mark.parametrize("part", [8, 4096])
def test_links_connect_chains_and_dense_groups(spark, part):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(200)}
    centre, chain = rng.getrandbits(64), rng.getrandbits(64)
    prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), 2)) for _ in range(150)}
    for _ in range(40):
        chain ^= sum(1 << b for b in rng.sample(range(64), 3))
        prints.add(chain)
    signed = np.array(sorted(prints), dtype=np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    links = simhash.near_links(table, part=part)
    got = {r.node: r.root for r in connected_components(links).collect()}
    mask = (1 << 64) - 1
    want = plain_groups(sorted(signed), lambda a, b: ((a ^ b) & mask).bit_count() <= 3)
    alone = {n for n, c in Counter(want.values()).items() if c == 1}
    assert got == {n: r for n, r in want.items() if n not in alone}


def test_components_of_long_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100)]
    star = [(1000, 1000 + i) for i in range(1, 300)] + [(5000, 1005), (5000, 5001), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(path + star, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(101)} | {1000 + i: 1000 for i in range(300)} | {5000: 1000, 5001: 1000}


def test_one_document_of_each_group_stays(documents, no_documents):
    named = documents.withColumn("component_id", F.lit("x")).withColumn("print", F.lit(1))
    kept = simhash.keep_one_per_group(named)
    assert kept.columns == named.columns
    groups = simhash.near_duplicate_groups(documents)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in groups.select("component_id").distinct().collect())
    assert simhash.keep_one_per_group(no_documents).count() == 0


def test_one_row_stays_of_repeated_ids_and_rows(spark):
    texts = {k: " ".join(f"{k}{i}" for i in range(30)) for k in "abc"}
    rows = [(1, texts["a"]), (1, texts["a"]), (1, texts["b"]), (2, texts["b"]), (None, texts["c"]), (3, texts["c"]), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("clash"))
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.drop("row").collect())) == sorted(
        f"Row(doc_id={i}, text={t!r})" for i, t in [(1, texts["a"]), (1, texts["b"]), (None, texts["c"]), (4, None)]
    )
