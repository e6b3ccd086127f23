"""Small made-up documents with the cases every operator has to handle."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, label int"


def invented_texts(seed: int = 5) -> list[tuple]:
    """Rows with clashing extra columns: nulls, empty and very long texts, exact and near copies, shared passages."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("aeinrsto", k=draw.randint(2, 7))) for _ in range(300)]
    words = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    shared, rows = words(45), []
    for i in range(60):
        own = words(draw.randint(3, 120))
        if i % 4 == 0:
            at = draw.randint(0, len(own))
            own = own[:at] + shared[draw.randint(0, 10):] + own[at:]
        rows.append(" ".join(own) if i % 3 else "\n ".join(own))
    rows += [None, None, "", " \t\n", "ß", rows[1], rows[1], rows[5] + " End", rows[5].upper(),
             "a b " * 60, "x" * 5000, " ".join(words(30_000)), " é ok\x0b\x0cno \x1f sep " * 12]
    return [(i * 3, t, "en", None, "clash", i % 2) for i, t in enumerate(rows)]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(invented_texts(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
