import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tripmart.llm import language_id as li

# Made-up languages: each draws its words from syllables of its own, with some in common.
SYLLABLES = {"aa": ["ka", "lo", "mi", "é"], "bb": ["ka", "trö", "sch", "un"], "cc": ["дом", "ка", "ло"]}


def text(rng, lang, count):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(count))


def made_up_documents(spark):
    rng = random.Random(8)
    rows = [(i, text(rng, lang, rng.choice([2, 20, 300])), lang) for i in range(400) for lang in [rng.choice(sorted(SYLLABLES))]]
    rows += [(1000, None, "aa"), (1001, "", "bb"), (1002, "12 + 3 = ?", "aa"), (1003, text(rng, "cc", 9), None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_documents_and_texts_without_letters(spark, as_folder):
    docs = made_up_documents(spark)
    got = {r.doc_id: r for r in li.document_languages(spark, as_folder(docs)).collect()}
    for r in docs.filter("doc_id < 1000").collect():
        assert got[r.doc_id].lang_pred == r.lang and 0.3 < got[r.doc_id].score <= 1
    assert [got[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "cc"]
    assert np.mean([r.accepted for r in got.values()]) > 0.95


def test_foreign_texts_are_not_accepted(spark):
    model = li.learn(made_up_documents(spark))
    row = spark.createDataFrame([("qxw zvv jjq " * 30,)], "text string").select(li.identify(F.col("text"), model).alias("x")).first()
    assert row.x.lang in SYLLABLES and not row.x.accepted


def plain_probability(tables, run):
    """Interpolated Kneser-Ney by its definition, over dictionaries of runs by length."""
    if not run:
        return 1 / 2**16
    counts, shorter = tables[len(run)], plain_probability(tables, run[1:])
    same = [r for r in counts if r[:-1] == run[:-1]]
    if not same:
        return shorter
    return (max(counts.get(run, 0) - 0.75, 0) + 0.75 * len(same) * shorter) / sum(counts[r] for r in same)


def plain_runs(t):
    s = "   " + " ".join(re.findall(r"[^\W\d_]+", t.lower())) + " "
    return [s[i - 3 : i + 1] for i in range(3, len(s))] if s.strip() else []


def test_equals_a_plain_model():
    rng = random.Random(9)
    learned = [text(rng, lang, 200) + " 漢字 \U00020000\U00020001, Ende." for lang in ("bb", "cc")]
    model = li.Model(["bb", "cc"], [li.Counts(*np.unique(li.runs([t])[0], return_counts=True)) for t in learned])
    texts = ["Kaun, schtrö!", "ломи ка", "字漢 \U00020000", "q", "", "7", text(rng, "aa", 5)]
    entropy, n = model.cross_entropy(texts)
    for i, t in enumerate(learned):
        tables = {4: Counter(plain_runs(t))}
        for length in (3, 2, 1):
            tables[length] = Counter(r[1:] for r in tables[length + 1])
        for j, wanted in enumerate(map(plain_runs, texts)):
            assert n[j] == len(wanted)
            bits = -sum(math.log(plain_probability(tables, r)) for r in wanted) / max(1, len(wanted))
            assert math.isclose(entropy[j, i], bits, rel_tol=1e-5, abs_tol=1e-9)


def test_letters_of_every_plane_have_a_language(spark):
    rows = [(i, "漢字仮名" * 9, "aa") for i in range(9)] + [(i, "\U00020000\U00020001\U0002A6D0" * 9, "bb") for i in range(9)]
    model = li.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([("\U00020001\U0002A6D0",), ("仮名",), ("\U0001D400\U00031350",), ("\U0001F642 3",)], "text string")
    got = [r[0] for r in asked.select(li.identify(F.col("text"), model).lang).collect()]
    assert got[:2] == ["bb", "aa"] and got[2] in ("aa", "bb") and got[3] == "und"


def test_texts_do_not_depend_on_their_neighbours():
    rng = random.Random(10)
    texts = ["", "?", *[text(rng, "bb", n) for n in (1, 5, 90)], "Ein, zwei -- drei!", "🙂 ok"]
    together, of = li.runs(texts)
    for i, t in enumerate(texts):
        assert np.array_equal(together[of == i], li.runs([t])[0])


def test_empty_table(spark, no_documents, as_folder):
    assert li.document_languages(spark, as_folder(no_documents)).count() == 0
