"""Vectorised hashing against plain strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from riskloom.llm.words import occurs_twice, slices, window_hashes
from tests.llm.conftest import WORD

TEXTS = ["the cat", None, "", " \n\t ", "the  cat\x0bsat\r\non the mat", "é 😀 é", "a\x85b \x1c", "the cat"]


def test_words_hash_alike_if_and_only_if_equal():
    for size in (1, 10, 1000):
        hashed, words = [], []
        for part in slices(pa.array(TEXTS), size):
            starts, ends, firsts = part.word_spans()
            hashed += part.hashes(starts, ends).tolist()
            texts = [t or "" for t in TEXTS[part.rows]]
            assert np.diff(firsts).tolist() == [len(WORD.findall(t)) for t in texts]
            words += [w for t in texts for w in WORD.findall(t)]
        assert len(hashed) == len(words)
        assert len(set(hashed)) == len(set(words)) == len(set(zip(hashed, words)))


def test_windows_stay_inside_a_text():
    values = np.array([1, 2, 3, 1, 2, 9, 9], np.uint64)
    hashes, firsts = window_hashes(values, np.array([0, 3, 5, 5, 7]), 2)
    assert firsts.tolist() == [0, 2, 3, 3, 4]
    assert hashes[0] == hashes[2] and len(set(hashes.tolist())) == 3
    short, firsts = window_hashes(values, np.array([0, 3, 5, 5, 7]), 3, keep_short=True)
    assert firsts.tolist() == [0, 1, 2, 2, 3] and len(short) == 3


def test_occurs_twice():
    values = np.array([5, 1, 5, 2, 5], np.uint64)
    assert occurs_twice(values).tolist() == [True, False, True, False, True]
    assert occurs_twice(values, after_first=True).tolist() == [False, False, True, False, True]
    assert occurs_twice(values[:0]).tolist() == []
