"""Equal texts and repeated lines, with native functions only."""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

import riskloom.llm.exact as exact
from riskloom.expected_sql import sql_for
from riskloom.llm import lines
from riskloom.llm.lines import LEAST_CHARS, drop_repeated_lines, repeated_lines
from tests.conftest import data_dir
from tests.llm.conftest import WORD


def everything(docs):
    return sorted(tuple(r) for r in docs.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect())


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_exact_groups_match_sql(spark, scale):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM '{data_dir(scale)}/documents.parquet'")
    want = sorted(con.execute(sql_for("exact_copies")).fetchall())
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    assert everything(exact.exact_groups(docs)) == want
    # A hash of one byte makes different texts collide.
    assert everything(exact.exact_groups(docs, lambda c: F.substring(F.md5(c), 1, 2))) == want


def test_exact_copies_of_odd_texts(docs_of):
    docs = docs_of(["a b", "ab", None, " \n", "", "a\tb\x0b", "a b"])
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact.exact_groups(docs).collect()}
    assert got == {0: (5, 4), 1: (5, 4), 5: (5, 4), 6: (5, 4), 2: (3, 3), 3: (3, 3), 4: (3, 3)}
    kept = exact.drop_exact_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 5}
    assert exact.exact_groups(docs.limit(0)).count() == 0


def expected_lines(rows):
    """Removed line numbers by looking at every earlier line's deletions."""
    seen, deletions, out = set(), set(), {}
    for doc_id, text in sorted(rows):
        removed, count = [], 0
        for number, line in enumerate((text or "").split("\n")):
            if not WORD.search(line):
                continue
            count += 1
            shorter = [line[:k] + line[k + 1:] for k in range(len(line))] if len(line) >= LEAST_CHARS else []
            if (line in seen or any((k, s) in deletions for k, s in enumerate(shorter))
                    or (shorter and (None, line) in deletions)
                    or any(s in seen and len(s) >= LEAST_CHARS for s in shorter)):
                removed.append(number)
            seen.add(line)
            deletions.update(enumerate(shorter))
            deletions.update((None, s) for s in shorter)
        out[doc_id] = (count, removed)
    return out


@pytest.mark.parametrize("stretch", [lines.STRETCH, 2])
def test_repeated_lines_match_brute_force(docs_of, odd_documents, monkeypatch, stretch):
    monkeypatch.setattr(lines, "STRETCH", stretch)  # short ones cut these lines in several steps
    # Made up: random lines with up to two changed characters.
    choose = random.Random(3)
    bases = ["".join(choose.choices("abé ", k=choose.randint(17, 26))) for _ in range(12)]

    def changed(line):
        for _ in range(choose.randint(0, 2)):
            k = choose.randrange(len(line))
            line = line[:k] + choose.choice(["", "a", "b" + line[k], "é"]) + line[k + 1:]
        return line

    made = ["\n".join(changed(choose.choice(bases)) for _ in range(choose.randint(0, 6))) for _ in range(150)]
    for docs in (docs_of([*made, None, "", " \n "]), odd_documents.filter("length(text) < 4000 or text is null")):
        want = expected_lines([(r.doc_id, r.text) for r in docs.collect()])
        assert {r.doc_id: (r.n_lines, sorted(r.removed)) for r in repeated_lines(docs).collect()} == want


def test_very_long_lines(docs_of):
    # Made up: one line of 200,000 characters, then copies with edits.
    line = "".join(random.Random(5).choices("abcdé ", k=200_000))
    edited = [line[:7] + line[8:], line[:150_000] + "X" + line[150_001:], line + "b", "XX" + line[2:], "Y" + line[:-1]]
    removed = {r.doc_id: r.removed for r in repeated_lines(docs_of([line, *edited])).collect()}
    assert removed == {0: [], 1: [0], 2: [0], 3: [0], 4: [], 5: []}


def test_least_length_is_a_parameter(docs_of):
    docs = docs_of(["Step 1", "Step 2", "a", "b"])
    assert [r.removed for r in repeated_lines(docs).orderBy("doc_id").collect()] == [[], [], [], []]
    assert [r.removed for r in repeated_lines(docs, 4).orderBy("doc_id").collect()] == [[], [0], [], []]


def test_lines_leave_the_text(docs_of):
    docs = docs_of(["x\n\ny", "y\nz\n\nx", None])
    left = drop_repeated_lines(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {0: "x\n\ny", 1: "z\n", 2: None}
    assert repeated_lines(docs.limit(0)).count() == 0
