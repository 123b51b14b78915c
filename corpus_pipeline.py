"""From raw documents to training ids: filter, thin out copies, mix sources, encode.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm import line_quality, mixing, pieces, simhash, toxicity
from tripmart.llm.common import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity, learned from the labels."""
    return toxicity.keep_civil_documents(docs, read_table(spark, base_dir, "labels"))


def drop_poor(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return line_quality.keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target sizes."""
    return mixing.repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: piece ids of each document and the text they stand for."""
    return pieces.encoded_documents(docs, pieces.default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, base_dir)
