import math
import random

import numpy as np
import pytest

from tripmart.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def expected(rows):
    """Negatives found by comparing each anchor with every row."""
    kept = []
    for vec_id, vector, label, _ in rows:
        if label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        kept.append((vec_id, (label + 1) % 10 if vec_id % 7 == 0 else label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    result = set()
    for anchor, label, vector in kept:
        if anchor % 100:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, l, v in kept if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fit = [r for r in ranked if r[2] != label and 80 * -p <= 100 * -r[0] <= 100 * -p]
            result |= {(anchor, positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(fit[:5])}
    return result


def made_up_vectors(count: int, width: int, noise: float):
    """Vectors around ten centres, some longer than others, with ties, zeros and unusable rows."""
    rng = random.Random(9)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(10)]
    rows = []
    for i in range(count):
        label, size = rng.randrange(10), rng.choice([0.1, 0.1, 0.1, 0.5])
        rows.append((i, [size * (c + rng.gauss(0, noise)) for c in centres[label]], label, "x"))
    rows += [(count + i, rows[i % 200][1], rng.randrange(10), None) for i in range(0, 400)]
    odd = [None, [None] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1), [0.0] * width]
    rows += [(10_000 + 100 * i, v, 1, None) for i, v in enumerate(odd)] + [(20_000, [1.0] * width, None, None)]
    return rows


@pytest.mark.parametrize("width,noise", [(3, 0.3), (16, 0.2), (16, 2.0)])
def test_negatives_equal_brute_force(spark, as_folder, monkeypatch, width, noise):
    monkeypatch.setattr(hn, "SLICE_QUERIES", 30)
    rows = made_up_vectors(1500, width, noise)
    got = hn.embedding_negatives(spark, as_folder(spark.createDataFrame(rows, SCHEMA), "embeddings")).collect()
    assert len(got) == len(set(got)) > 0
    assert {tuple(r) for r in got} == expected(rows)


def test_candidates_hold_every_row_that_reaches_the_score():
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(2000, 4)) * 100)
    bucket, pruned = hn.Bucket(np.arange(2000), np.zeros(2000), vectors), 0
    for anchor in vectors[:200]:
        scores = vectors @ anchor
        score = np.sort(scores)[-5]
        rows = bucket.candidates(anchor, float(np.sqrt(anchor @ anchor)), score)
        if rows is not None:
            pruned += len(rows) < 1000
            assert set(np.flatnonzero(scores >= score)) <= set(rows)
    assert pruned > 100


def test_no_vectors(spark, as_folder):
    got = hn.embedding_negatives(spark, as_folder(spark.createDataFrame([], SCHEMA), "embeddings"))
    assert got.count() == 0 and len(got.columns) == 6
