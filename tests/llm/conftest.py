"""Small document tables for the tests of text operations."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table from texts, or from (text, source) or (text, source, lang) rows."""
    def make(rows):
        rows = [(r, "a", "en") if r is None or isinstance(r, str) else (*r, "en")[:3] for r in rows]
        return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, (t, source, lang) in enumerate(rows)], SCHEMA)

    return make


@pytest.fixture
def invent():
    """Invents texts of so many made-up words, the same on every run."""
    rng = random.Random(7)
    syllables = [a + b for a in "bdfgklmnprstv" for b in "aeiou"]
    return lambda n: " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


# Made-up odd texts: none, empty, white space only, one word, other scripts, control characters, a very long word.
ODD = [None, "", " \n\t ", "Word", "word", "日本語 текст ελληνικά", "a\x00b\x1f c\x0bd", "x" * 50_000, "ß ẞ İ", "a b c d", "A b\tc  D"]
