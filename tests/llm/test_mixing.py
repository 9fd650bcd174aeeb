"""Mixes against their targets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.llm import mixing
from tests.conftest import data_dir
from tests.llm.conftest import WORD


def weighing(*weights):
    """Weights by source number."""
    return lambda number, size: F.element_at(F.array(*map(F.lit, weights)), (number + 1).cast("int"))


@pytest.mark.parametrize("sizes, weights, targets", [
    ([10, 10], [1, 3], [5, 15]), ([10, 90], [1, 1], [30, 70]), ([10, 20, 170], [10, 10, 1], [30, 60, 110]),
    ([0, 5], [1, 1], [0, 5]), ([0], [1], [0]), ([], [1], [])])
def test_targets_stop_at_three_times_the_size(spark, sizes, weights, targets):
    sources = spark.createDataFrame(list(enumerate(sizes)), "source_no long, source_size long")
    found = {r.source_no: r.target for r in mixing.with_targets(sources, weighing(*weights)).collect()}
    assert found == pytest.approx(dict(enumerate(targets)))


def test_any_number_of_sources(docs_of, monkeypatch):
    # Made up: more sources than a table to broadcast may hold, one of them large.
    monkeypatch.setattr(mixing, "FEW_SOURCES", 5)
    monkeypatch.setattr(mixing, "SHARD_ROWS", 7)
    names = [None, *(f"s{i:02}" for i in range(40)), *["s07"] * 60]
    mix = mixing.Mix(docs_of(["w " * 30] * len(names), names), block_words=10)
    rows = mix.documents.collect()
    order = sorted({n for n in names if n}) + [None]
    assert {r.source: r.source_no for r in rows} == {name: i for i, name in enumerate(order)}
    assert sum({r.source_no: r.target for r in rows}.values()) == pytest.approx(30 * len(names))
    taken = {r.source_no: r.n for r in mix.stream().join(mix.documents, "doc_id").groupBy("source_no").agg(
        F.sum("n_words").alias("n")).collect()}
    assert all(abs(taken[r.source_no] - r.target) <= 1 for r in rows)


@pytest.mark.parametrize("block", [7, 64, 1024])
def test_stream_meets_the_targets(odd_documents, block):
    docs = odd_documents
    mix = mixing.Mix(docs, block_words=block)
    pieces = mix.stream().collect()
    sizes = {r.doc_id: len(WORD.findall(r.text or "")) for r in docs.collect()}
    taken = dict.fromkeys(sizes, 0)
    slots: dict[int, int] = {}
    for p in pieces:
        assert 0 <= p.first_word and p.first_word + p.n_words <= sizes[p.doc_id]
        taken[p.doc_id] += p.n_words
        slots[p.slot] = slots.get(p.slot, 0) + p.n_words
    assert max(slots.values()) <= block
    by_source: dict[int, list] = {}
    for r in mix.documents.collect():
        assert r["size"] == sizes[r.doc_id] and taken[r.doc_id] <= 3 * r["size"]
        own = by_source.setdefault(r.source_no, [r.target, 0])
        own[1] += taken[r.doc_id]
    assert all(abs(target - got) <= 1 for target, got in by_source.values())
    assert sorted(map(tuple, pieces)) == sorted(map(tuple, mixing.Mix(docs, block_words=block).stream().collect()))


def test_every_stretch_holds_the_sources_in_proportion(docs_of):
    docs = docs_of(["w " * 400] * 40, ["a"] * 20 + ["b"] * 20)
    mix = mixing.Mix(docs, weighing(1, 3), block_words=20)
    source = {r.doc_id: r.source_no for r in mix.documents.collect()}
    order = [source[p.doc_id] for p in sorted(mix.stream().collect()) if p.first_word % 20 == 0]
    for at in range(0, len(order) - 40, 40):
        assert 7 <= order[at:at + 40].count(0) <= 13


def test_small_tables_and_whole_documents(docs_of):
    assert mixing.Mix(docs_of(["a"]).limit(0)).stream().count() == 0
    assert mixing.Mix(docs_of([None, " "])).stream().count() == 0
    docs = docs_of(["a b"] * 10 + ["c d e"] * 10 + [None], ["x"] * 10 + ["y"] * 10 + ["x"]).withColumnRenamed("lang", "_id")
    mixed = mixing.mix_documents(docs, weighing(1, 1))
    assert mixed.columns == docs.columns
    assert 23 <= sum(len(r.text.split()) for r in mixed.filter("source = 'x'").collect()) <= 27


def test_mixed_documents_come_in_the_order_of_the_mix(docs_of):
    docs = docs_of(["w " * 1024] * 120, ["a"] * 60 + ["b"] * 60)
    rows = mixing.mix_documents(docs, weighing(1, 3)).collect()
    assert len(rows) == 120
    assert all(one.doc_id != following.doc_id for one, following in zip(rows, rows[1:]))
    for at in range(0, 120, 20):
        assert 3 <= sum(r.source == "a" for r in rows[at:at + 20]) <= 7


def test_taken_documents_have_a_slot(spark):
    rows = mixing.mixed_sources(spark, data_dir("odd")).collect()
    assert any(r.taken for r in rows) and all((r.first_slot is None) == (r.taken == 0) for r in rows)
