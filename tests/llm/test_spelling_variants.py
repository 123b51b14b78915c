import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from tripmart.llm import spelling_variants as sv


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(rows):
    """Forms and roots of documents by comparing all words with all others."""
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            if h % 97 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    found = {}
    for w in n:
        others = sorted((-n[x], x) for x in n if near(w, x))
        form = others[0][1] if others and -others[0][0] >= 2 * n[w] else None
        found[w] = (form, len(others))
    rows = set()
    for w, (form, size) in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        rows.add((w, form, root, n[w], size, n.get(form)))
    return rows


def made_up_documents(seed: int, count: int):
    """Random words over few letters, so that chains, ties and repeated letters come up."""
    rng = random.Random(seed)
    letters = "aabÀ÷Bz"
    stems = ["".join(rng.choice(letters) for _ in range(rng.randint(4, 8))) for _ in range(150)]
    texts = [" ".join(rng.choice(stems[: rng.choice([5, 40, 150])]) for _ in range(60)) for _ in range(count)]
    texts += ["chained " * 40 + "chaineds " * 12 + "chainedsz " * 4, None, "", "12 !?", "y" * 3000, "y" * 3000, "y" * 3000, "y" * 2999, "y" * 2999 + " " + "y" * 2999]
    return list(enumerate(texts))


def test_variants_equal_brute_force(spark, as_folder):
    rows = made_up_documents(1, 80)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("word", F.lit("clash"))
    got = {tuple(r) for r in sv.document_variants(spark, as_folder(docs)).collect()}
    assert got == expected(rows)
    assert any(r[1] and r[1] != r[2] for r in got)


def test_full_partitions_are_cut_without_losing_pairs(spark):
    rng = random.Random(2)
    words = sorted({"".join(rng.choice("abc") for _ in range(rng.randint(5, 8))) for _ in range(800)})
    table = spark.createDataFrame([(w,) for w in words], "word string")
    pairs = {frozenset(r) for r in sv.near_pairs(table, limit=5).collect()}
    assert pairs == {frozenset((a, b)) for a in words for b in words if a < b and near(a, b)}


def test_acceptor_is_minimal():
    states, first = sv.minimal_acceptor(["aa", "ab", "ba", "bb"])
    assert len(states) == 3 and len(states[first]) == 2


def test_no_documents(spark, no_documents, as_folder):
    assert sv.document_variants(spark, as_folder(no_documents)).count() == 0
