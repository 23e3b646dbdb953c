"""Words and shingles against regular expressions."""

import re

import numpy as np
import pyarrow as pa

from pricetape.llm.words import shingles, texts, words
from tests.llm.conftest import ODD


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_words_and_shingles_tell_the_same_texts_apart_as_plain_ones(invent):
    rows = ODD + [invent(n) for n in (3, 4, 5, 6, 40)] + [invent(5)] * 2
    names, runs = {}, {}
    for step in (1, 100, 1 << 20):
        for t in texts(pa.array(rows, pa.string()), step):
            found = words(t)
            hashes, first = shingles(found)
            for i in range(len(t)):
                own = plain_words(rows[t.first_row + i])
                for word, name in zip(own, found.hashes[found.first[i]:found.first[i + 1]], strict=True):
                    assert names.setdefault(word, name) == name
                spans = [tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))] if own else []
                for span, name in zip(spans, hashes[first[i]:first[i + 1]], strict=True):
                    assert runs.setdefault(span, name) == name
    assert len(set(names.values())) == len(names) and len(set(runs.values())) == len(runs)


def test_a_slice_of_a_column_starts_at_its_own_rows():
    column = pa.array(["one two", "three", None, "four five six"]).slice(1)
    assert [np.diff(words(t).first).tolist() for t in texts(column)] == [[1, 0, 3]]
