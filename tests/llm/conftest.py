"""Small corpora that the tests build, and one with odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, row string, mix string"


def sentence(rng: random.Random, words: int, syllables: str) -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


def table(spark, texts, first: int = 0):
    """Documents with further columns whose names operators use themselves."""
    return spark.createDataFrame([(first + i, t, "xx", f"s{i % 3}" if i % 5 else None, 0, "a", "b", "c") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="session")
def odd(spark):
    """Null, empty, blank, one-word, very long, non-ASCII and repeated texts, and a repeated row."""
    rng = random.Random(3)
    long = sentence(rng, 30_000, "ka lo mi tu")
    texts = [None, "", " \n\t ", "one", "Été 你好 \U0001f600", long, long, "x" * 50_000, "a b c d e f", "a b c d e f"]
    docs = table(spark, texts)
    return docs.union(docs.where("doc_id = 8"))


@pytest.fixture(scope="session")
def empty(odd):
    return odd.limit(0)
