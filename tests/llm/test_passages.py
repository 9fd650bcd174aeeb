"""Repeated passages against a count of every window."""

from __future__ import annotations

from collections import Counter

import pytest

from riskloom.llm import repeats
from riskloom.llm.passages import remove_repeated_passages
from tests.llm.conftest import WORD


def expected(rows, width):
    words = {i: WORD.findall(t or "") for i, t in rows}
    seen = Counter(tuple(w[k:k + width]) for w in words.values() for k in range(len(w) - width + 1))
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - width + 1) if seen[tuple(w[k:k + width])] > 1 for j in range(width)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("width", [3, 35])
def test_matches_brute_force(spark, odd_documents, docs_of, width):
    made = docs_of(["a b c d e", "x a b c y", None, "", "q q q q q", "b c", "A b c", "a\tb\nc"])
    for docs in (made, odd_documents):
        got = {r.doc_id: r for r in remove_repeated_passages(docs, width).collect()}
        want = expected([(r.doc_id, r.text) for r in docs.collect()], width)
        assert {i: (r.n_words, r.n_removed, r.text) for i, r in got.items()} == want
        for r in got.values():
            assert sum(s["last"] - s["first"] + 1 for s in r.removed) == r.n_removed


def test_counts_merged_in_several_steps(odd_documents, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(repeats, "RANGE_VALUES", 500)
    monkeypatch.setattr(repeats, "FAN_BITS", 2)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(odd_documents, 5).collect()}
    assert got == expected([(r.doc_id, r.text) for r in odd_documents.collect()], 5)


def test_empty_table(docs_of):
    assert remove_repeated_passages(docs_of(["a"]).limit(0)).count() == 0
