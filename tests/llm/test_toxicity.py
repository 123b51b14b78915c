import random

import pyarrow as pa
from pyspark.sql import functions as F

from tripmart.llm import toxicity as tx


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i] + [0] * len(b), row
        for j, y in enumerate(b, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y))
    return row[-1]


def test_automaton_finds_exactly_the_words_within_one_edit():
    rng = random.Random(6)
    terms = {"".join(rng.choice("abc") for _ in range(rng.randint(3, 8))): 1.0 for _ in range(60)}
    trie = tx.Trie(terms)
    for _ in range(5000):
        word = "".join(rng.choice("abcd") for _ in range(rng.randint(1, 9)))
        near = word in terms or any(len(t) >= 5 and edits(word, t) <= 1 for t in terms)
        found = trie.near(word)
        assert (found is not None) == near and (found is None or edits(word, found) <= 1), word


def test_context_excuses_quotation():
    # "grobnik" is made up to stand for an insult.
    scorer = tx.Scorer(tx.Model((("grobnik", 8.0),), 1.0, -4.0))
    assert scorer.score("you are a grobnik and everybody knows") > 0.9
    assert scorer.score("you are a gr0bnik") > 0.8
    assert scorer.score('the witness then said "you grobnik" and left') < 0.5
    assert scorer.score('"good morning" you grobnik "and good night"') > 0.9
    assert scorer.score(None) == scorer.score("") == scorer.score("plain words") < 0.1


def made_up_corpus(spark, count=900):
    """Texts of random syllables; one in five holds made-up insults, some misspelled where not labelled."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ru", "te", "so"]) for _ in range(rng.randint(1, 4)))
    insults = ["grobnik", "zwachel", "plimfort", "drusbeck"]
    docs, labels = [], []
    for i in range(count):
        text = [word() for _ in range(rng.choice([5, 40, 200]))]
        toxic = i % 5 == 0
        if toxic:
            term = rng.choice(insults)
            text.insert(rng.randrange(len(text)), term if i % 3 else term[:3] + "x" + term[4:])
        docs.append((i, " ".join(text), "own"))
        if i % 3:
            labels.append((i, int(toxic)))
    docs += [(10_000, None, None), (10_001, "", None)]
    labels += [(10_000, None), (None, 1), (77_777, 1)]
    return spark.createDataFrame(docs, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_learned_scores_hold_on_unlabelled_and_misspelled_texts(spark, as_folder):
    docs, labels = made_up_corpus(spark)
    as_folder(labels, "labels")
    got = {r.doc_id: r for r in tx.document_toxicity(spark, as_folder(docs)).collect()}
    assert {d for d, r in got.items() if r.predicted} == {i for i in range(900) if i % 5 == 0}
    assert 0.1 < sum(r.held_out for r in got.values()) / len(got) < 0.3
    kept = tx.keep_civil_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 722


def test_terms_of_a_rare_language_are_learned_in_a_large_sample(spark):
    # "grobnik" and "zwachel" are made up to stand for insults of a common and a rare language.
    texts = [(f"grobnik a{i}", 1) for i in range(3000)] + [(f"zwachel b{i}", 1) for i in range(20)]
    texts += [(f"plain c{i}", 0) for i in range(6000)]
    rows = [(i, text, toxic) for i, (text, toxic) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = tx.learn(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert {term for term, _ in model.terms} == {"grobnik", "zwachel"}


def test_no_labels_and_no_documents(spark):
    docs, labels = made_up_corpus(spark, 400)
    assert tx.keep_civil_documents(docs, labels.limit(0)).count() == docs.count()
    assert tx.keep_civil_documents(docs.limit(0), labels).count() == 0
    assert tx.keep_civil_documents(docs.withColumn("toxic", F.lit(1)), labels).count() == 322


def test_a_task_passes_its_word_counts_on_before_they_grow():
    texts = [" ".join(f"word{(7 * i + k) % 90}" for k in range(10)) for i in range(60)]
    labels = [i % 2 for i in range(60)]
    parts = list(tx._count_by_class([pa.RecordBatch.from_arrays([pa.array(texts), pa.array(labels)], names=["text", "toxic"])], tx._words_of, most=30))
    assert len(parts) > 1 and max(p.num_rows for p in parts) < 30 + 10
    found = {}
    for word, toxic, clean in (row.values() for p in parts for row in p.to_pylist()):
        a, b = found.get(word, (0, 0))
        found[word] = a + toxic, b + clean
    assert found == {
        w: tuple(sum(w in t.split() for t, label in zip(texts, labels) if label == side) for side in (1, 0))
        for w in {w for t in texts for w in t.split()}
    }
