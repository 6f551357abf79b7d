"""Small documents, made up for the tests, with the odd rows that real corpora hold."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row string, node string, shard string"


def prose(seed: int, words: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghiklmnoprstuwz") for _ in range(pick.randint(2, 8))) for _ in range(words)]


def frame(spark, texts):
    """A documents table from (doc_id, text, source), with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", s, None, "x", "y", "z", "s") for i, t, s in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_texts():
    base = prose(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    far = [*base[:40], *prose(2, 80)]
    long_text = " ".join(prose(3, 30_000))
    return [
        (10, " ".join(base), "a"),
        (11, " ".join(near), "a"),
        (12, " ".join(far), "b"),
        (13, "\n".join(base).upper(), None),
        (14, None, "b"),
        (15, "", "b"),
        (16, " \n\t ", None),
        (17, "one", "a"),
        (18, "ONE", "a"),
        (19, long_text, "c"),
        (20, long_text, "c"),
        (20, long_text, "c"),
        (21, "Ünïcödé 文字 and # symbols $ here", "b"),
        (21, "other text under the same id", "b"),
        (None, "no id here at all", "a"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    return frame(spark, odd_texts)


@pytest.fixture(scope="session")
def no_docs(spark):
    return frame(spark, [])
