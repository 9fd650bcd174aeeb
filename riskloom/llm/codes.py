"""Compress vectors to one byte per part: the number of the nearest entry in a codebook.

A vector is cut into equal parts, and each part position has a codebook of its own.
Finding the nearest entry starts from a coarse grid.  All parts that fall into one cell
of the grid share a short list of entries: those whose least distance from the cell is
no more than the smallest of all greatest distances.  No other entry can be nearest to
anything in the cell.  Lists are made when a cell is first met and kept; only the
entries on them are compared exactly.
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

PARTS, ENTRIES, ROUNDS, FACTOR = 16, 64, 2, 256
MOST_CELLS = 1 << 15  # cells that one codebook remembers
ROWS_TOGETHER = 4096


class Grid:
    """One codebook, and for each grid cell met so far the entries that may be nearest there."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        size = entries.shape[1]
        # All cell numbers of a part together fit into one 64-bit number.
        self.most = min(64, int(2 ** (62 / size)))
        self.width = np.maximum(1, entries.std(axis=0).astype(np.int64) // 2)
        self.origin = entries.mean(axis=0).astype(np.int64) - self.width * (self.most // 2)
        self.steps = self.most ** np.arange(size, dtype=np.int64)
        self.forget()

    def forget(self) -> None:
        self.cells = np.zeros(0, np.int64)
        self.lists = np.zeros((0, len(self.entries)), bool)

    def _may_be_nearest(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries another one does not beat everywhere in it."""
        place = cells[:, None] // self.steps % self.most
        low = self.origin + place * self.width
        high = np.where(place == self.most - 1, LARGEST, low + self.width - 1)
        low = np.where(place == 0, -LARGEST, low)
        below, above = low[:, None] - self.entries, self.entries - high[:, None]
        least = (np.maximum(0, np.maximum(below, above)) ** 2).sum(axis=2)
        greatest = (np.maximum(-below, -above) ** 2).sum(axis=2)
        return least <= greatest.min(axis=1)[:, None]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each part, the first of equally near ones, and its squared distance."""
        cells, own = np.unique(np.clip((parts - self.origin) // self.width, 0, self.most - 1) @ self.steps,
                               return_inverse=True)
        new = np.setdiff1d(cells, self.cells, assume_unique=True)
        if len(new):
            if len(self.cells) + len(new) > MOST_CELLS:
                self.forget()
                new = cells
            at = np.searchsorted(self.cells, new)
            self.cells = np.insert(self.cells, at, new)
            self.lists = np.insert(self.lists, at, self._may_be_nearest(new), axis=0)
        row, entry = np.nonzero(self.lists[np.searchsorted(self.cells, cells)[own]])
        distance = ((parts[row] - self.entries[entry]) ** 2).sum(axis=1)
        firsts = np.searchsorted(row, np.arange(len(parts)))
        least = np.minimum.reduceat(distance, firsts)
        hits = np.flatnonzero(distance == least[row])
        return entry[hits[np.searchsorted(row[hits], np.arange(len(parts)))]], least


def _codes(codebooks: np.ndarray, batches: Iterator[pa.RecordBatch]) \
        -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Batches with their vectors cut into parts, the parts' codes and their squared distances."""
    grids = [Grid(entries) for entries in codebooks]
    for whole, vectors in matrices(batches):
        for first in range(0, len(whole), ROWS_TOGETHER):
            parts = vectors[first: first + ROWS_TOGETHER].reshape(-1, *codebooks.shape[::2])
            codes, errors = zip(*(grid.nearest(parts[:, i]) for i, grid in enumerate(grids)))
            yield whole.slice(first, ROWS_TOGETHER), parts, np.stack(codes, axis=1), np.stack(errors, axis=1)


def fit_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of all part positions: an array by part, entry and component.

    ``rows`` has ``vec_id`` and whole-number ``components``.  Codebooks start as the
    vectors with the smallest ids (null last), so there are fewer entries if there are
    fewer vectors.  Each round moves every entry to the mean, rounded down, of the
    parts nearest to it; an entry without any stays.
    """
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "components").select("components").limit(entries).collect()
    start = np.array([r[0] for r in first], np.int64)
    codebooks = start.reshape(len(start), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):
        def add(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            places, size, width = codebooks.shape
            totals = np.zeros((places, size, width + 1), np.int64)
            for _, cut, codes, _ in _codes(codebooks, batches):
                for i in range(places):
                    totals[i, :, width] += np.bincount(codes[:, i], minlength=size)
                    for k in range(width):
                        # Exact: a batch's sums stay below 2**53.
                        totals[i, :, k] += np.bincount(codes[:, i], cut[:, i, k], size).astype(np.int64)
            yield slot_batch(totals)

        totals = slot_totals(rows.select("components").mapInArrow(add, "slot long, total long"),
                             (*codebooks.shape[:2], codebooks.shape[2] + 1))
        counts = totals[..., -1:]
        codebooks = np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), codebooks)
    return codebooks


def encode_vectors(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (a byte for each part) and ``error``, the squared distance from what it stands for."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, codes, errors in _codes(codebooks, batches):
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()),
                 pa.array(errors.sum(axis=1))], ["vec_id", "label", "code", "error"])

    return rows.select("vec_id", "label", "components").mapInArrow(
        encode, "vec_id long, label int, code binary, error long")


def decode_vectors(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id`` and the whole-number ``components`` that each code stands for."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(len(batch), -1)
            whole = codebooks[np.arange(own.shape[1]), own].reshape(len(batch), -1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(list(whole), pa.list_(pa.int32()))],
                                             ["vec_id", "components"])

    return codes.select("vec_id", "code").mapInArrow(decode, "vec_id long, components array<int>")


def same_shape(rows: DataFrame, parts: int) -> DataFrame:
    """Rows as long as the vector with the smallest id among those that can be cut into equal parts."""
    rows = rows.filter(F.size("components") % parts == 0)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "components").select(F.size("components")).first()
    return rows.filter(F.size("components") == (first[0] if first else 0))


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     factor: int = FACTOR) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks they refer to.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored, and repeated rows and ids count as vectors of their own.  Left out are rows
    without a whole, finite vector, and those not as long as the first usable one.  An
    empty table gives no codes.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code is one byte, so a codebook has 1 to 256 entries")
    rows = same_shape(whole_numbers(vectors, factor, "vec_id", "label"), parts)
    if rows.isEmpty():
        return rows.sparkSession.createDataFrame([], "vec_id long, label int, code binary, error long"), \
            np.zeros((parts, 0, 0), np.int64)
    codebooks = fit_codebooks(rows, parts, entries, rounds)
    return encode_vectors(rows, codebooks), codebooks


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every vector, the error summed by label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(table(spark, data_dir, "embeddings"))
    work_root(spark)
    codes = codes.checkpoint()
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))
