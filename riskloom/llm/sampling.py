"""Choose a bounded sample of rows that stays the same from run to run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, those whose ``key`` hashes lowest, or all if there are fewer.

    Hashes are uniform, so a share of their range holds about that share of the
    rows.  Twice ``most`` is never exceeded, even if many rows repeat one key.
    """
    share = most / max(1, rows.count())
    if share >= 1:
        return rows
    return rows.filter(F.xxhash64(key) < -(1 << 63) + int(share * (1 << 64))).limit(2 * most)
