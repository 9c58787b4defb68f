"""Rows that the corpus tests build: ordinary texts and odd ones."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, t string, node long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and long texts, repeated rows and ids, and columns named like internal ones."""
    rng = random.Random(5)
    base = sentence(rng, 120)
    texts = [(1, base), (2, base.replace(" ", "\n")), (3, base + " extra"), (4, None), (5, ""), (6, " \t\n"),
             (7, "one"), (7, "one"), (7, "another text with the same id"), (None, "no id at all"), (None, base),
             (8, "x" * 300_000), (9, sentence(rng, 40_000)), (10, "Ünïcödé 漢字 🎉 text"), (11, "one")]
    rows = [(i, t, "en" if i != 3 else None, None if i == 2 else "src", None, "clash", 0) for i, t in texts]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)
