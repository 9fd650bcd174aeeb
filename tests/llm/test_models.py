"""Quality and language models by held-out accuracy, their statistics by brute force."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from riskloom.llm import language, quality
from tests.conftest import data_dir
from tests.llm.conftest import WORD

TEXTS = [None, "", " \n", "a a a a", "a b c x a b c", "x\nx\n\n x\nx\r", "#$ <b> 50% | é", "one two"]


def counts(text):
    words, seen, covered, lines, again = WORD.findall(text), {}, set(), set(), 0
    for k in range(len(words) - 2):
        seen.setdefault(tuple(words[k:k + 3]), []).append(k)
    for places in seen.values():
        if len(places) > 1:
            covered |= {k + j for k in places for j in range(3)}
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in lines
            lines.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered))


def test_statistics_match_brute_force(spark, docs_of, odd_documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    for docs in (docs_of(TEXTS), odd_documents):
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        for r in quality.judge_quality(docs, none).collect():
            want = counts(texts[r.doc_id])
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
            assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
            assert r.kept == (not r.base_failed) and r.quality_score is None
    assert quality.judge_quality(docs_of(["a"]).limit(0), none).count() == 0


def test_junk_is_told_from_good_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    learned = labels.filter("doc_id % 3 != 0")
    rows = (quality.judge_quality(docs, learned).join(labels.filter("doc_id % 3 = 0"), "doc_id")
            .filter("not base_failed").select("quality", "kept").collect())
    good, junk = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert len(junk) > 50 and sum(good) / len(good) > 0.98 and sum(junk) / len(junk) < 0.1
    kept = quality.drop_junk(docs, learned)
    assert kept.columns == docs.columns and 0.7 < kept.count() / docs.count() < 0.95


@pytest.fixture(scope="module")
def models(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    return docs, language.train(docs.filter("doc_id % 4 != 0"), most_docs=300)


def test_languages_of_unseen_documents(models):
    docs, learned = models
    held = docs.filter("doc_id % 4 = 0 and lang is not null")
    rows = language.identify(held, learned).join(held.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.99
    assert all(0 <= r.score <= 1 for r in rows) and sum(r.accepted for r in rows) / len(rows) > 0.9


def test_copies_of_one_text_leave_the_others_to_learn_from(models):
    docs, _ = models
    different = docs.filter("doc_id % 4 != 0 and lang = 'en'").orderBy("doc_id").limit(200)
    copies = different.limit(1).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(100_000)))).select(*docs.columns)
    others = docs.filter("doc_id % 4 != 0 and lang != 'en'")
    learned = language.train(others.unionByName(different).unionByName(copies), most_docs=300)
    rows = language.identify(docs.filter("doc_id % 4 = 0 and lang = 'en'"), learned).collect()
    assert sum(r.lang_pred == "en" for r in rows) / len(rows) > 0.99


def test_texts_without_a_known_language(docs_of, models):
    odd = docs_of([None, "", "12 ² !", "Привет мир как дела сегодня", "the " * 50])
    rows = sorted(language.identify(odd, models[1]).collect())
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3 and not any(r.accepted for r in rows[:4])
    assert rows[4].lang_pred == "en"
    nothing = language.train(odd)
    assert {r.lang_pred for r in language.identify(odd, nothing).collect()} == {"und"}
