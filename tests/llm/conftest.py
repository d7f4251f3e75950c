"""Small made-up documents with every kind of odd row."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def words(seed: int, count: int, stock: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(stock)}" for _ in range(count))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, blank and wordless texts, repeated and near-repeated rows, a shared passage, one long text."""
    passage = words(1, 30)
    near = words(2, 200).split()
    texts = [None, "", " \t\n", "!!! 42", "one", words(3, 60), words(3, 60), passage, f"{words(4, 25)} {passage} {words(5, 9)}",
             f"{passage}\n{words(6, 20)}", " ".join(near), " ".join([*near[:-1], "other"]), words(7, 5000), "a " * 50]
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "s1", "s2", "s3"][i % 4], 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], (None, words(8, 40), None, None, None)], DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
