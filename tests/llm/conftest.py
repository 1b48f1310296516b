"""Invented documents for the corpus operators."""

from __future__ import annotations

import random

import pytest

FORM = "doc_id long, text string, lang string, source string, n_chars int, row int, word string, node long, component string"


def made_up(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=5)) for _ in range(words))


@pytest.fixture(scope="session")
def prose():
    return made_up


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(rows):
        """Documents from (doc_id, text, source), with extra columns whose names clash with the operators' own."""
        full = [(i, t, "en", s, len(t or ""), 1, "x", 2, "y") for i, t, s in rows]
        return spark.createDataFrame(full, FORM)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """NULLs in every place, blank and very long texts, repeated rows and ids."""
    text = made_up(1, 60)
    return [(1, text, "a"), (1, text, "a"), (2, text, None), (None, made_up(2, 40), "b"), (3, None, "b"), (4, "", "a"),
            (5, " \n\t ", "c"), (6, "Ünï \U0001F600 cödé", "c"), (7, made_up(3, 30_000), "a"), (8, "one", "b"), (3, "one", None)]
