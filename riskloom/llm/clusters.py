"""Cluster vectors around centroids, comparing most of them by a few bits per component.

Every vector gets a second, coarse form: the number of the cell that each component
falls in.  For one centroid, a table tells how near and how far any value of a cell can
be from the centroid's component; adding up the table's answers gives an interval for
the distance.  A centroid whose interval lies above another's cannot be the nearest.
Only vectors for which several centroids remain are looked at in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.vectors import LARGEST, matrices, slot_batch, slot_totals, whole_numbers
from riskloom.session import table, work_root

CLUSTERS, ROUNDS, FACTOR, LENGTH = 16, 3, 64, 64
BITS = 6
ROWS_TOGETHER = 4096


class Cells:
    """Where the cells of each component lie; the outermost have no end."""

    def __init__(self, centroids: np.ndarray, bits: int = BITS):
        # The first centroids are a random draw of vectors, so they show how components spread.
        count = 1 << bits
        spread = 4 * centroids.std(axis=0) + 1
        steps = np.linspace(-1, 1, count - 1)[:, None]
        self.firsts = np.unique(np.floor(centroids.mean(axis=0) + steps * spread).astype(np.int64), axis=0)
        self.low = np.concatenate((np.full((1, centroids.shape[1]), -LARGEST), self.firsts))
        self.high = np.concatenate((self.firsts - 1, np.full((1, centroids.shape[1]), LARGEST)))

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Cell number of every component."""
        return np.stack([np.searchsorted(edges, x, "right") for edges, x in zip(self.firsts.T, vectors.T)],
                        axis=1).astype(np.uint8)

    def bounds(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared difference by component, cell and centroid."""
        below = self.low.T[:, :, None] - centroids.T[:, None]
        above = centroids.T[:, None] - self.high.T[:, :, None]
        return np.maximum(0, np.maximum(below, above)) ** 2, np.maximum(-below, -above) ** 2


def nearest(cells: np.ndarray, vectors: np.ndarray, centroids: np.ndarray,
            bounds: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Nearest centroid of each vector, the first of equally near ones."""
    least, greatest = (np.zeros((len(cells), len(centroids)), np.int64) for _ in range(2))
    for k, own in enumerate(cells.T):
        least += bounds[0][k, own]
        greatest += bounds[1][k, own]
    open_ = least <= greatest.min(axis=1)[:, None]
    found = open_.argmax(axis=1)
    unsure = np.flatnonzero(open_.sum(axis=1) > 1)
    row, centroid = np.nonzero(open_[unsure])
    distance = np.full((len(unsure), len(centroids)), np.iinfo(np.int64).max)
    distance[row, centroid] = ((vectors[unsure[row]] - centroids[centroid]) ** 2).sum(axis=1)
    found[unsure] = distance.argmin(axis=1)
    return found


def with_cells(rows: DataFrame, cells: Cells) -> DataFrame:
    """``vec_id``, ``components`` and the coarse form of each vector, a byte per component."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in matrices(batches):
            coarse = pa.array([row.tobytes() for row in cells.of(vectors)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["components"], coarse],
                                             ["vec_id", "components", "cells"])

    return rows.select("vec_id", "components").mapInArrow(add, "vec_id long, components array<int>, cells binary")


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, cells: Cells) \
        -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    bounds = cells.bounds(centroids)
    for whole, vectors in matrices(batches):
        for first in range(0, len(whole), ROWS_TOGETHER):
            batch, part = whole.slice(first, ROWS_TOGETHER), vectors[first: first + ROWS_TOGETHER]
            coarse = np.frombuffer(b"".join(batch["cells"].to_pylist()), np.uint8).reshape(part.shape)
            yield batch, part, nearest(coarse, part, centroids, bounds)


def _moved(rows: DataFrame, centroids: np.ndarray, cells: Cells) -> np.ndarray:
    """Centroids moved to the mean, rounded down, of the vectors nearest to them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, vectors, cluster in _assigned(batches, centroids, cells):
            own = (cluster == np.arange(len(centroids))[:, None]).astype(float)
            totals[:, :-1] += (own @ vectors).astype(np.int64)  # exact: a batch's sums stay below 2**53
            totals[:, -1] += own.sum(axis=1).astype(np.int64)
        yield slot_batch(totals)

    totals = slot_totals(rows.mapInArrow(add, "slot long, total long"), (len(centroids), centroids.shape[1] + 1))
    counts = totals[:, -1:]
    return np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, factor: int = FACTOR,
                    length: int = LENGTH, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of all usable vectors, and the centroids.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored, and
    repeated rows and ids count as vectors of their own.  Rows without ``length`` finite
    components are left out.  The first centroids are the vectors whose ids, hashed with
    the seed, come first.  A centroid that no vector is nearest to stays where it is.
    An empty table gives no rows.
    """
    rows = whole_numbers(vectors.filter(F.size("embedding") == length), factor, "vec_id")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = rows.orderBy(place.asc_nulls_last(), "components").select("components").limit(clusters).collect()
    if not start:
        return rows.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, length), np.int64)
    centroids = np.array([r[0] for r in start], np.int64)
    cells = Cells(centroids)
    work_root(rows.sparkSession)
    rows = with_cells(rows, cells).checkpoint()
    for _ in range(rounds):
        centroids = _moved(rows, centroids, cells)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part, cluster in _assigned(batches, centroids, cells):
            distance = ((part - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    return rows.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and distance of every vector, with sums over its cluster and over all, and its centroid's digest."""
    rows, centroids = cluster_vectors(table(spark, data_dir, "embeddings"))
    rows = rows.checkpoint() if len(centroids) else rows
    digests = spark.createDataFrame(
        [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())],
        "cluster int, centroid_sha256 string")
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    # One row for each cluster.
    described = F.broadcast(sums.join(digests, "cluster"))
    return (rows.join(described, "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"),
                    "centroid_sha256"))
