import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tripmart.llm import line_quality as lq


def expected(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if seen[x] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(w),
        sum(map(len, w)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
        len(w) < 10 or 100 * len(covered) > 20 * len(w),
    )


def test_counts_equal_brute_force(spark, documents, as_folder):
    got = {
        r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        for r in lq.document_quality(spark, as_folder(documents)).collect()
    }
    assert got == {r.doc_id: expected(r.text) for r in documents.collect()}


def test_shared_lines_reject_depleted_documents_only(spark):
    # Made-up corpus: 60 notices that differ in one short line, 400 articles with one notice line,
    # and 100 copies of one article.
    notice = "All of the rights in this work are reserved by nobody in particular at any time"
    rows = [(i, f"{notice}\nn{i}", "host") for i in range(60)]
    rows += [(100 + i, f"{notice}\n" + " ".join(f"w{i}x{k}" for k in range(80)), "host") for i in range(400)]
    rows += [(1000 + i, "\n".join(f"a{k} b{k} c{k} d{k}" for k in range(20)), "host") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in lq.keep_good_documents(docs).collect()}
    assert kept == {i for i, _, _ in rows if i >= 100}


def test_notice_pages_are_rejected_and_edited_copies_kept(spark):
    # Made-up corpus: 100 pages with ten words of their own beside a notice that only they hold,
    # and 100 copies of one article, each with another word changed.
    notice = "\n".join(" ".join(f"notice{k}x{j}" for j in range(30)) for k in range(3))
    rows = [(i, f"{notice}\n" + " ".join(f"w{i}x{k}" for k in range(10)), "host") for i in range(100)]
    article = [f"a{k}" for k in range(200)]
    for i in range(100):
        edited = article[: 2 * i] + [f"edit{i}"] + article[2 * i + 1 :]
        rows.append((1000 + i, "\n".join(" ".join(edited[k : k + 8]) for k in range(0, 200, 8)), "host"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id for r in lq.keep_good_documents(docs).collect()} == set(range(1000, 1100))


def test_notices_count_in_large_hosts_and_short_lines_by_share(spark):
    # Made-up corpus: 30 pages with a notice and 30 with short phrases, among 2000 other texts of the host.
    notice = " ".join(f"notice{k}" for k in range(40))
    phrases = "\n".join(f"see part {k}" for k in range(10))
    rows = [(i, f"{notice}\nw{i} v{i}", "host") for i in range(30)]
    rows += [(100 + i, f"{phrases}\nw{i} v{i}", "host") for i in range(30)]
    rows += [(1000 + i, " ".join(f"t{i}x{k}" for k in range(12)), "host") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    rejected = docs.join(lq.keep_good_documents(docs), "doc_id", "left_anti")
    assert {r.doc_id for r in rejected.collect()} == set(range(30))


def test_repeated_rows_are_judged_one_by_one(spark):
    # Made-up corpus: a notice that many documents share makes up half of one document, which comes twice.
    notice = "all of the rights in this work are reserved by nobody in particular"
    rows = [(i, f"{notice}\n" + " ".join(f"w{i}x{k}" for k in range(12)), "host") for i in range(60)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, source string")
    assert lq.keep_good_documents(docs).count() == 61


def test_limits_count_per_host(spark):
    line = "this line is held by documents of many hosts but by few of each host"
    rows = [(i, f"{line}\nw{i} v{i} u{i}", f"host{i % 30}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert lq.keep_good_documents(docs).count() == 300


def test_empty_table_and_extra_columns(documents, no_documents):
    assert lq.keep_good_documents(no_documents).count() == 0
    named = documents.withColumn("host", F.lit(1)).withColumn("lines", F.lit("x")).withColumn("kept", F.lit(None))
    assert lq.keep_good_documents(named).columns == named.columns


def test_pages_of_nothing_but_boilerplate_are_rejected(spark):
    # Made-up corpus: 300 pages of one notice and menu lines, and an article that comes with single lines left out.
    rng = random.Random(3)
    notice = " ".join(f"notice{k}" for k in range(40))
    menu = [f"go to part {k} of these pages now" for k in range(40)]
    rows = [(i, "\n".join([notice, *rng.sample(menu, 8)]), "host") for i in range(300)]
    article = [" ".join(f"a{k}x{j}" for j in range(12)) for k in range(40)]
    rows += [(1000 + i, "\n".join(article[:i] + article[i + 1 :]), "host") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id for r in lq.keep_good_documents(docs).collect()} == set(range(1000, 1040))


def test_rows_are_removed_by_text_and_not_by_id(spark):
    good = " ".join(f"w{k}" for k in range(30))
    rows = [(1, good, "a", "x"), (1, "too short", "a", None), (None, "short", None, None), (None, good, None, None), (2, None, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, host string")
    kept = lq.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, [r for r in docs.collect() if r.text == good]))
