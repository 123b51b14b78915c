import random

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)
VOCABULARY = ["river", "stone", "über", "naïve", "cloud", "seven", "paper", "Ring,", "walk.", "Öl", "#tag", "100%", "on", "日本"]


def prose(rng: random.Random, count: int) -> str:
    """Made-up text for the tests."""
    return "".join(rng.choice(VOCABULARY) + rng.choice([" ", " ", " ", "  ", "\n", "\t"]) for _ in range(count))


@pytest.fixture(scope="session")
def documents(spark):
    """Small made-up documents with copies, odd white space, empty and missing values."""
    rng = random.Random(5)
    texts = [prose(rng, rng.choice([1, 4, 12, 60, 300])) for _ in range(120)]
    texts += [texts[7]] * 15 + [texts[8].replace("river", "lake")] * 3
    texts += [None, "", " \n\t ", "\n\n", "one", "same line\nsame line\nsame line", "a b c d e " * 40, "x" * 50_000]
    rows = [
        (i * 3, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "c", None]), None if t is None else len(t))
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture()
def as_folder(scratch):
    """Writes a table under its name and returns the folder, as jobs read it."""

    def write(df, name="documents"):
        df.write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write
