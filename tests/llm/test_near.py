"""Near copies against all pairs of full shingle sets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from riskloom.llm import near
from riskloom.llm.components import component_roots
from riskloom.llm.near import FEW, drop_near_copies, near_groups
from tests.llm.conftest import WORD


def shingles(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected(rows, percent):
    sets = {i: shingles(t) for i, t in rows}
    having = defaultdict(set)
    for i, s in sets.items():
        for x in s:
            having[x].add(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in sets.items():
        for j, both in Counter(j for x in s for j in having[x] if j < i).items():
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def result(docs, percent):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_groups(docs, percent).collect()}


@pytest.mark.parametrize("percent", [80, 85])
def test_matches_all_pairs(odd_documents, percent):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert result(odd_documents, percent) == expected(rows, percent)


def test_a_crowd_of_versions(docs_of):
    # Made up: many versions of one text, most of them just short of a link to each other.
    choose = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(base)]
    for i in range(3 * FEW):
        own = list(choose.choice(texts).split() if i % 5 == 0 else base)
        for k in choose.sample(range(150), choose.choice([1, 2, 3, 4])):
            own[k] = f"v{choose.randrange(400)}"
        texts.append(" ".join(own))
    texts += [None, "", "one two", "One TWO", "one two three four five six"]
    want = expected(list(enumerate(texts)), 85)
    assert result(docs_of(texts), 85) == want
    docs = docs_of(texts)
    kept = drop_near_copies(docs, 85)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if w[2]}


def test_two_families_are_not_compared_pair_by_pair(docs_of, monkeypatch):
    # Made up: two revisions of one text, each in many versions; no version links to one of the other revision.
    choose = random.Random(8)
    base = [f"w{i}" for i in range(300)]
    revised = [f"r{i}" if i % 60 < 6 else w for i, w in enumerate(base)]
    texts = []
    for i in range(4 * FEW):
        own = list(base if i % 2 else revised)
        own[choose.randrange(300)] = f"v{i}"
        texts.append(" ".join(own))
    counted = []

    def across(*args):
        pairs = pairs_across(*args).checkpoint()
        counted.append(pairs.count())
        return pairs

    pairs_across = near._pairs_across
    monkeypatch.setattr(near, "_pairs_across", across)
    assert result(docs_of(texts), 80) == expected(list(enumerate(texts)), 80)
    assert counted[0] < len(texts)


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (130, 129)]
    found = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 131)}}


def test_empty_table(docs_of):
    assert near_groups(docs_of(["a"]).limit(0)).count() == 0
