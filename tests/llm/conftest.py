"""Small corpora built for the tests; all texts, numbers and credentials in them are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

# Extra columns named like those that the operators make.
ODD_SCHEMA = "doc_id long, text string, id string, row string, kept string, bucket int, component int, repeated string"


@pytest.fixture(scope="session")
def prose():
    """``prose(seed, n)``: n invented words with common ones among them."""

    def write(seed: int, n: int) -> str:
        rng = random.Random(seed)
        word = lambda: "".join(rng.choices("abdeghilmnorstu", k=rng.randint(3, 9)))
        common = ["the", "of", "and", "is", "in"]
        return " ".join(rng.choice(common) if rng.random() < 0.3 else word() for _ in range(n))

    return write


@pytest.fixture(scope="session")
def odd_docs(spark, prose):
    """Null ids and texts, empty, blank and very long texts, repeated rows, ties, and clashing column names."""
    long_text = prose(1, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, long_text),
        (5, long_text),
        (6, "x" * 50_000),
        (7, "é\U0001f600 ß\u00a0word"),
        (8, prose(2, 40)),
        (8, prose(2, 40)),
        (None, prose(3, 40)),
        (None, None),
    ]
    return spark.createDataFrame([(i, t, None, "r", "k", 1, None, "x") for i, t in rows], ODD_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], T.StructType().add("doc_id", "long").add("text", "string"))


@pytest.fixture(scope="session")
def docs_of(spark):
    """``docs_of(texts)``: a table of documents with ids from 0, over several partitions."""
    return lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
