"""Helpers for the corpus operators: small tables that a test builds, with odd rows."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A ``documents`` table from texts or (doc_id, text) pairs."""

    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCS)

    return make


SYLLABLES = ["an", "be", "cor", "dil", "es", "fo", "gra", "hin", "ist", "jo", "kal", "lu", "men", "nor", "ost", "pa"]


@pytest.fixture(scope="session")
def prose():
    """Sentences of made-up words, the same for the same seed."""

    def make(seed: int, n_words: int) -> str:
        rng = random.Random(seed)
        words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)]
        return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(words))

    return make
