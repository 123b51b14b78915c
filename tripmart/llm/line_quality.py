"""Quality rules for documents: repetition inside a text, and lines shared across a host's texts.

The cross-document rule hashes each normalised line and counts, per host, how
many different documents hold it.  Lines above the limit are boilerplate and
are removed; a document left with too little text is rejected.

Copies of one text must not turn its own lines into boilerplate.  Equal texts
count as one document.  So do edited copies: texts that agree with one
representative in most of what they hold beside the shared lines, or in nearly
all lines if they hold nothing else.  A page that adds words of its own to a
shared notice is a document of its own, however short its addition, and so is
one that combines shared lines in a way of its own.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import read_table, stored, words

WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A line is boilerplate if more than MIN_LINE_DOCS documents of its host hold it.
# Lines of under MIN_WORDS words recur by chance in large hosts, so they must
# also stand in more than LINE_SHARE of the host's documents.
MIN_LINE_DOCS = 20
LINE_SHARE = 0.02
# Texts with at least this share of their words in shared lines may be edited copies.
COPY_SHARE = 0.2
# They are if the representative holds this share of their other word pairs, or of their lines.
SAME_PAIRS = 0.5
SAME_LINES = 0.8
# A document is depleted if boilerplate lines hold more than this share of its words.
MAX_REMOVED_SHARE = 0.8


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def window_hashes(word_array: Column, width: int = WINDOW) -> Column:
    """A hash for each run of ``width`` words; none for shorter texts."""
    last = F.size(word_array) - width
    return F.when(
        last >= 0,
        _let(
            F.transform(word_array, lambda w: F.xxhash64(w)),
            lambda h: F.transform(
                F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)])
            ),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def repeated_words(hashes: Column, width: int = WINDOW) -> Column:
    """Number of words that lie in a window found twice or more, the first one included."""

    def covered(placed: Column) -> Column:
        # Positions of windows equal to a neighbour in hash order.
        twice = F.filter(
            placed,
            lambda x, i: (x["h"] == F.get(placed, i - 1)["h"]) | (x["h"] == F.get(placed, i + 1)["h"]),
        )
        starts = F.array_sort(F.transform(twice, lambda x: x["at"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("total"), F.lit(-width).alias("last")),
            lambda acc, at: F.struct(
                (acc["total"] + F.least(F.lit(width), at - acc["last"])).alias("total"), at.alias("last")
            ),
            lambda acc: acc["total"],
        )

    in_order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(in_order, covered))


def _body(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def _host(host: str) -> Column:
    """NULL as a host of its own."""
    return F.coalesce(F.concat(F.lit("0"), F.col(host)), F.lit("1"))


def _filled_lines(body: Column) -> Column:
    return F.filter(F.split(body, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\u000b\f\r"))) > 0)


def _normal(line: Column) -> Column:
    return F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " ")


def text_features(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``(row, doc_id, host, n_words, ..., lines, text_id, body_id)``: what the rules need of each text.

    ``row`` numbers the rows, so that repeated ids stay apart; it is fixed once
    the result is stored.
    ``lines`` holds a hash and word count for each line with a word.  A line is
    normalised by lower case and by dropping everything but letters and digits
    between words.  ``text_id`` is a hash of all normalised lines, ``body_id`` one
    of the text as it is.  A NULL text counts as empty; a NULL host is a host of its own.
    """
    read = docs.select(
        "doc_id",
        _host(host).alias("host"),
        _body(text).alias("body"),
        words(F.col(text)).alias("words"),
        _filled_lines(_body(text)).alias("raw_lines"),
    ).withColumn("windows", window_hashes(F.col("words")))
    lines = F.transform(
        F.col("raw_lines"),
        lambda line: F.struct(
            F.xxhash64(_normal(line)).alias("line"),
            F.size(words(line)).alias("n"),
        ),
    )
    return read.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(F.regexp_replace("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("raw_lines") - F.size(F.array_distinct("raw_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        lines.alias("lines"),
        F.xxhash64("body").alias("body_id"),
    ).withColumn("text_id", F.xxhash64("lines.line"))


def common_lines(features: DataFrame, min_docs: int = MIN_LINE_DOCS) -> DataFrame:
    """``(host, line, texts)`` of the lines that more than ``min_docs`` different texts of a host hold."""
    return (
        features.select("host", "text_id", F.explode("lines.line").alias("line"))
        .distinct()
        .groupBy("host", "line")
        .agg(F.count("*").alias("texts"))
        .filter(F.col("texts") > min_docs)
    )


def shared_lines(features: DataFrame, common: DataFrame) -> DataFrame:
    """``(row, host, text_id, body_id, doc_id, n_words, line, n, texts)``: each row's :func:`common_lines`."""
    keys = ["row", "host", "text_id", "body_id", "doc_id", "n_words"]
    return features.select(*keys, F.explode("lines").alias("x")).select(*keys, "x.line", "x.n").join(common, ["host", "line"])


def edited_copies(shared: DataFrame, common: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """``(host, text_id, copy_of)`` of texts that repeat a representative in what they add to their :func:`shared_lines`.

    Texts are compared with the longest one that has the same rarest shared
    line, ``copy_of``: copies of one text have it in common, and pages with a
    notice beneath them don't.
    """
    likely = stored(
        shared.groupBy("row", "host", "text_id", "body_id", "doc_id", "n_words")
        .agg(F.sum("n").alias("n_shared"), F.min(F.struct("texts", "line"))["line"].alias("copy_of"))
        .filter(F.col("n_shared") >= COPY_SHARE * F.col("n_words"))
        .groupBy("host", "text_id")
        # One row stands for all copies of a text.
        .agg(F.min(F.struct("body_id", "doc_id", "copy_of", "n_words")).alias("x"))
        .select("host", "text_id", "x.*"),
        "likely-copies",
    )
    alone = likely.groupBy("host", "copy_of").agg(F.max(F.struct("n_words", "text_id"))["text_id"].alias("first"), F.count("*").alias("n"))
    likely = likely.join(alone.filter("n > 1"), ["host", "copy_of"]).withColumnRenamed("doc_id", "of_doc")
    bodies = docs.select("doc_id", F.xxhash64(_body(text)).alias("body_id"), _body(text).alias("body"))
    lines = bodies.join(likely, (bodies["body_id"] == likely["body_id"]) & F.expr("doc_id <=> of_doc")).select(
        "host", "text_id", "copy_of", "first", F.explode(F.transform(_filled_lines(F.col("body")), _normal)).alias("plain")
    )
    lines = lines.select(
        "host", "text_id", "copy_of", "first", F.xxhash64("plain").alias("line"), window_hashes(words(F.col("plain")), 2).alias("pairs")
    )
    lines = stored(lines.join(common.select("host", "line", "texts"), ["host", "line"], "left"), "lines-of-likely-copies")
    texts = lines.groupBy("host", "copy_of", "text_id").agg(
        F.array_distinct(F.flatten(F.collect_list(F.when(F.col("texts").isNull(), F.col("pairs"))))).alias("pairs"),
        F.collect_set("line").alias("lines"),
    )
    firsts = lines.filter("text_id = first").groupBy("host", "copy_of").agg(
        F.flatten(F.collect_list("pairs")).alias("its_pairs"), F.collect_set("line").alias("its_lines")
    )
    same_pairs = F.size(F.array_intersect("pairs", "its_pairs")) >= SAME_PAIRS * F.size("pairs")
    same_lines = F.size(F.array_intersect("lines", "its_lines")) >= SAME_LINES * F.size("lines")
    return (
        texts.join(firsts, ["host", "copy_of"])
        .filter(F.when(F.size("pairs") > 0, same_pairs).otherwise(same_lines))
        .select("host", "text_id", "copy_of")
    )


def boilerplate_lines(
    features: DataFrame, shared: DataFrame, copies: DataFrame, min_docs: int = MIN_LINE_DOCS, share: float = LINE_SHARE
) -> DataFrame:
    """``(host, line)`` of every line that too many different documents of a host hold."""
    different = features.select("host", "text_id").distinct().groupBy("host").agg(F.count("*").alias("host_docs"))
    held = (
        shared.groupBy("host", "text_id", "line")
        .agg(F.max("n").alias("n"))
        .join(copies, ["host", "text_id"], "left")
        .select("host", "line", "n", F.coalesce("copy_of", "text_id").alias("document"))
        .groupBy("host", "line", "document")
        .agg(F.max("n").alias("n"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("docs"), F.max("n").alias("n"))
        .filter(F.col("docs") > min_docs)
    )
    common = (F.col("n") >= MIN_WORDS) | (F.col("docs") > share * F.col("host_docs"))
    return held.join(different, "host").filter(common).select("host", "line")


def judge(docs: DataFrame, max_removed: float = MAX_REMOVED_SHARE) -> DataFrame:
    """The counts of :func:`text_features` with ``n_removed_words``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or over 20% of them in repeated
    windows.  ``kept``: not failed, and boilerplate lines hold at most
    ``max_removed`` of the words.
    """
    features = stored(text_features(docs), "line-quality")
    common = stored(common_lines(features), "common-lines")
    shared = stored(shared_lines(features, common), "shared-lines")
    removed = (
        shared.join(boilerplate_lines(features, shared, edited_copies(shared, common, docs)), ["host", "line"])
        .groupBy("row")
        .agg(F.sum("n").alias("n_removed_words"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        features.drop("lines", "text_id")
        .join(removed, "row", "left")
        .drop("row")
        .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("n_removed_words") <= max_removed * F.col("n_words")))
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return judge(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_removed_words",
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns.

    The verdict follows from text and source alone, so rows are removed by
    these: repeated and NULL ids make no difference.
    """
    # Stored, as the size of a stored table lets a small one be sent to all tasks instead of shuffling the texts.
    rejected = stored(judge(docs).filter(~F.col("kept")).select("host", "body_id").distinct(), "rejected-texts")
    same = (_host("source") == rejected["host"]) & (F.xxhash64(_body("text")) == rejected["body_id"])
    return docs.join(rejected, same, "left_anti")
