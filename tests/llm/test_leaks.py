"""Benchmark leaks against a plain search, and the index against plain comparisons."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from riskloom.llm import leaks
from riskloom.llm.fm_index import FmIndex
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, width=10):
    windows = {}
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - width + 1) if own else 0):
            windows.setdefault(tuple(own[k: k + width]), set()).add(item)
    found = []
    for doc, text in docs:
        own, hit, met = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if names := windows.get(tuple(own[k: k + size])):
                    hit.update(range(k, k + size))
                    met |= names
        names = sorted(str(i) for i in met if i is not None)
        found.append((doc, len(own), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)))
    return sorted(found)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_matches_a_plain_search(spark, scale):
    docs, items = (spark.read.parquet(f"{data_dir(scale)}/{name}.parquet").collect() for name in ("documents", "benchmark"))
    found = sorted(map(tuple, leaks.benchmark_leaks(spark, data_dir(scale)).collect()))
    assert found == expected([(r.doc_id, r.text) for r in docs], [(r.item_id, r.text) for r in items])
    assert any(r[-1] for r in found)


# Made up: leaks at the edges, repeated and overlapping ones, and items too short for a window.
ITEMS = [(7, "one two three four five"), (70, "four five six seven"), (8, "a b"), (9, None), (10, "..."), (None, "x"), (8, "ß 9")]
DOCS = ["One TWO three, four\nfive six seven", "zero one two three x four five", "a. B a b", None, "", "b a", "ß 9!",
        "one two three four", "three four five six, and five six seven"]


@pytest.fixture
def tables(spark, docs_of):
    return docs_of(DOCS).withColumnRenamed("lang", "leaks"), spark.createDataFrame(ITEMS, "item_id long, text string")


def summed(found):
    return sorted((r.doc_id, r.n_words, sum(e - b for b, e in r.leaks), len(r["items"]),
                   hashlib.sha256(",".join(r["items"]).encode()).hexdigest(), bool(r.leaks)) for r in found.collect())


@pytest.mark.parametrize("block, shard", [(1 << 20, 1 << 20), (20, 3)])
def test_any_size_of_block_and_shard(monkeypatch, tables, block, shard):
    monkeypatch.setattr(leaks, "BLOCK_BYTES", block)
    monkeypatch.setattr(leaks, "SHARD_WORDS", shard)
    docs, items = tables
    assert summed(leaks.find_leaks(docs, items, 3)) == expected(enumerate(DOCS), ITEMS, 3)


def test_leaks_are_cut_out(tables):
    docs, items = tables
    clean = leaks.drop_leaks(docs, leaks.find_leaks(docs, items, 3))
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {
        0: "", 1: "zero  four five", 2: "", 3: None, 4: "", 5: "b a", 6: "!", 7: "", 8: ", and "}


def test_empty_tables(tables):
    docs, items = tables
    assert leaks.find_leaks(docs.limit(0), items).count() == 0
    assert not any(r.leaks for r in leaks.find_leaks(docs, items.limit(0)).collect())


def test_index_finds_every_occurrence():
    random = np.random.default_rng(1)
    for _ in range(100):
        sizes = random.integers(0, 12, random.integers(1, 9))
        firsts = np.concatenate(([0], np.cumsum(sizes)))
        values = np.concatenate(([1, 2, 3], random.integers(1, 4, sizes.sum())))[:firsts[-1]]
        index = FmIndex.from_bytes(FmIndex.of(values, firsts).to_bytes())
        phrases = random.integers(0, values.max(initial=0) + 1, 40)
        starts = random.integers(0, 36, 30)
        ends = starts + random.integers(1, 5, 30)
        found = sorted(zip(*[x.tolist() for x in index.find(phrases, starts, ends)]))
        wanted = []
        for i, (a, b) in enumerate(zip(starts, ends)):
            phrase = phrases[a:b].tolist()
            for d, (first, end) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
                own = values[first:end].tolist()
                wanted += [(i, first + d + 1 + k) for k in range(len(own) - len(phrase) + 1) if own[k: k + len(phrase)] == phrase]
        assert found == sorted(wanted)
