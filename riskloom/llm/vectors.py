"""Embedding vectors as whole numbers, so that sums and distances are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Larger whole numbers count as this, so that no sum of squares leaves 64 bits.
LARGEST = 1 << 27


def whole_numbers(vectors: DataFrame, factor: int, *keep: str | Column) -> DataFrame:
    """The columns ``keep`` and ``components``: floor(``factor`` * x) for each x of ``embedding``.

    Rows whose embedding is null or empty, or holds a null, NaN or infinite component,
    are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def whole(x: Column) -> Column:
        return F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * factor))).cast("int")

    return (vectors.filter((F.size("embedding") > 0) & usable)
            .select(*keep, F.transform("embedding", whole).alias("components")))


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch that has rows, with its ``components`` as a matrix."""
    for batch in batches:
        if len(batch):
            yield batch, batch["components"].flatten().to_numpy().reshape(len(batch), -1).astype(np.int64)


def slot_totals(sums: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Add up rows of ``slot`` and ``total`` from all tasks into an array of the given shape."""
    found = np.zeros(shape, np.int64)
    for slot, total in sums.groupBy("slot").agg(F.sum("total")).collect():  # at most as many rows as slots
        found.flat[slot] = total
    return found


def slot_batch(totals: np.ndarray) -> pa.RecordBatch:
    """One task's part of such an array, without its zeros."""
    slots = np.flatnonzero(totals)
    return pa.RecordBatch.from_arrays([pa.array(slots), pa.array(totals.ravel()[slots])], ["slot", "total"])
