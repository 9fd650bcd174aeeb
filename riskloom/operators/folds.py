"""Stratified cross-validation folds without ranking a whole class in one task.

Rows are shuffled by a seeded 64-bit hash of their content.  A row's fold is
its position within its class in hash order, modulo ``k``, so within every
class the fold sizes differ by at most one.  Ranking inside a class with a
plain window would send the whole (large) negative class to one task, so the
hash is cut into ``2**bits`` equal ranges by its top bits (a hash is uniform,
so the ranges are balanced); the small table of per-range class counts is
prefix-summed and each range is ranked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_folds(df: DataFrame, label: str, k: int = 3, seed: int = 42,
                     bits: int = 10, fold_col: str = "fold") -> DataFrame:
    """Add ``fold_col`` in ``0..k-1``; deterministic for the same rows and seed."""
    content = [F.col(c) for c in df.columns]
    h = F.xxhash64(F.lit(seed), *content)
    ranged = df.withColumns({"_h": h, "_r": F.shiftright(h, 64 - bits)})
    counts = ranged.groupBy(label, "_r").agg(F.count(F.lit(1)).alias("_c"))
    # At most 2 * 2**bits rows: the offsets table is small by construction.
    before = Window.partitionBy(label).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, "_r", F.coalesce(F.sum("_c").over(before), F.lit(0))
                            .alias("_o"))
    local = Window.partitionBy(label, "_r").orderBy("_h")
    return (ranged.join(F.broadcast(offsets), [label, "_r"])
            .withColumn(fold_col, ((F.col("_o") + F.row_number().over(local) - 1) % k).cast("int"))
            .drop("_h", "_r", "_o"))
