"""Vector codes and clusters against plain comparisons with every entry."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from riskloom.llm import clusters, codes
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>, label int, code string"
# Made up: vectors that are missing, broken, far away, repeated or of another length.
ODD = [(0, [0.1] * 64), (1, [0.1] * 64), (1, [0.1] * 64), (2, None), (3, [None] + [0.0] * 63), (4, [math.nan] * 64),
       (5, [math.inf] + [0.0] * 63), (6, [-0.001, 1e30] * 32), (7, [0.5] * 32), (None, [0.3] * 64), (9, []), (10, [0.2] * 63)]


def whole(rows, factor):
    """Usable vectors in the order of their ids, null last, and their whole numbers."""
    kept = [(i, [max(-2**27, min(2**27, math.floor(factor * x))) for x in v], label) for i, v, label in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    return sorted(kept, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def moved(entries, groups):
    return [[sum(c) // len(g) for c in zip(*g)] if (g := groups.get(k)) else e for k, e in enumerate(entries)]


def nearest(x, entries):
    return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(entries))


def expected_codes(rows):
    rows = whole(rows, 256)
    found = {n: ([], 0) for n in range(len(rows))}
    books = []
    for p in range(0, 64, 4):
        entries = [v[p:p + 4] for _, v, _ in rows[:64]]
        for _ in range(2):
            groups = defaultdict(list)
            for _, v, _ in rows:
                groups[nearest(v[p:p + 4], entries)[1]].append(v[p:p + 4])
            entries = moved(entries, groups)
        for n, (_, v, _) in enumerate(rows):
            error, k = nearest(v[p:p + 4], entries)
            found[n] = found[n][0] + [k], found[n][1] + error
        books += entries
    by_label = defaultdict(int)
    for n, (_, _, label) in enumerate(rows):
        by_label[label] += found[n][1]
    digest = hashlib.sha256(",".join(str(x) for e in books for x in e).encode()).hexdigest()
    return sorted(((i, bytes(found[n][0]).hex(), found[n][1], by_label[label], digest)
                   for n, (i, _, label) in enumerate(rows)), key=str)


def expected_clusters(rows):
    rows = whole(rows, 64)
    first = sorted(rows, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v, _ in first[:16]]
    for _ in range(3):
        groups = defaultdict(list)
        for _, v, _ in rows:
            groups[nearest(v, centroids)[1]].append(v)
        centroids = moved(centroids, groups)
    found = [(i, *nearest(v, centroids)[::-1]) for i, v, _ in rows]
    sums = defaultdict(int)
    for _, k, d in found:
        sums[k] += d
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, k, d, sums[k], sum(sums.values()), digests[k]) for i, k, d in found), key=str)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("made-up")
    rows = [(i, v, n % 3 or None, "x") for n, (i, v) in enumerate(ODD)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return {"made-up": str(folder), "odd": data_dir("odd")}


@pytest.mark.parametrize("name", ["made-up", "odd"])
@pytest.mark.parametrize("query, expected", [(codes.vector_codes, expected_codes),
                                             (clusters.vector_clusters, expected_clusters)])
def test_matches_plain_comparisons(spark, folders, name, query, expected):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{folders[name]}/embeddings.parquet").collect()]
    assert sorted(map(tuple, query(spark, folders[name]).collect()), key=str) == expected(rows)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert codes.compress_vectors(empty)[0].count() == 0
    assert clusters.cluster_vectors(empty)[0].count() == 0


def test_codes_come_back_as_near_vectors(spark):
    vectors = spark.read.parquet(f"{data_dir('sf0.01')}/embeddings.parquet")
    coded, books = codes.compress_vectors(vectors)
    given = {r.vec_id: np.floor(256 * np.array(r.embedding)) for r in vectors.collect()}
    errors = {r.vec_id: r.error for r in coded.collect()}
    for r in codes.decode_vectors(coded, books).collect():
        assert ((given[r.vec_id] - r.components) ** 2).sum() == errors[r.vec_id]


@pytest.mark.parametrize("size", [1, 4, 7, 80])
def test_a_grid_forgets_without_changing_results(monkeypatch, size):
    random = np.random.default_rng(size)
    entries, parts = random.integers(-90, 90, (20, size)), random.integers(-400, 400, (900, size))
    entries[7] = entries[3]  # a tie goes to the first
    distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    monkeypatch.setattr(codes, "MOST_CELLS", 50)
    grid = codes.Grid(entries)
    for first in range(0, 900, 40):
        entry, distance = grid.nearest(parts[first: first + 40])
        assert (entry == distances[first: first + 40].argmin(axis=1)).all()
        assert (distance == distances[first: first + 40].min(axis=1)).all()


@pytest.mark.parametrize("bits", [2, 5, 8])
def test_coarse_cells_never_change_the_nearest_centroid(bits):
    random = np.random.default_rng(bits)
    centroids, vectors = random.integers(-30, 30, (16, 64)), random.integers(-60, 60, (500, 64))
    cells = clusters.Cells(centroids, bits)
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (clusters.nearest(cells.of(vectors), vectors, centroids, cells.bounds(centroids)) == distances.argmin(axis=1)).all()
