"""Small made-up documents with odd rows, shared by the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, root string, text_key string"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(900)]
    passage = " ".join(rng.choices(vocabulary, k=160))
    rows: list[tuple[int | None, str | None]] = []
    for i in range(60):
        own = rng.choices(vocabulary, k=rng.randint(20, 200))
        rows.append((10 * i, " ".join(own)))
        if i % 4 == 0:
            for j in range(1, 4):  # near copies that drift apart
                own[rng.randrange(len(own))] = "changed"
                rows.append((10 * i + j, " ".join(own).upper() if j == 2 else " ".join(own)))
        if i % 5 == 0:
            rows.append((10 * i + 7, f"{' '.join(own[:30])} {passage} {' '.join(own[-20:])}"))
    long = " ".join(rng.choices(vocabulary, k=30_000))
    return [*rows, rows[0], rows[0], (9001, None), (9002, ""), (9003, " \t\n"), (9004, "two words"), (9005, "Two  Words"),
            (None, "a row without an id"), (9006, "é ü 漢字 " * 80), (9007, long), (9008, long), (9009, "x" * 1000)]


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with the columns of the documents table and further ones whose names clash with working columns."""
    rows = [(i, t, None, ["a", "b", None][k % 3] if k % 9 else "a", None, "s", "r", "k") for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
