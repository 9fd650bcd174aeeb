"""Running totals along one global order without funnelling rows into one task.

A window with an ``orderBy`` and no ``partitionBy`` sends every row to a single
task.  Instead, the distinct keys are cut into ranges of about equal size
(boundaries from an approximate quantile sketch), each range is summed, the
small table of range totals is prefix-summed, and a window inside each range
adds its local running total to the offset of the ranges before it.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bucketize(df: DataFrame, input_col: str, output_col: str, cuts: list[float]) -> DataFrame:
    """Add the index of the range between sorted ``cuts`` that ``input_col`` falls in."""
    cuts = sorted({c for c in cuts if c == c})
    if not cuts:
        return df.withColumn(output_col, F.lit(0.0))
    return Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol=input_col,
                      outputCol=output_col, handleInvalid="keep").transform(df)


def _range_count(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(4, 4 * parts)


def running_totals_desc(keyed: DataFrame, key: str, value_cols: list[str],
                        ranges: int | None = None) -> DataFrame:
    """For each distinct ``key``: sums of ``value_cols`` over all rows with key >= it.

    ``keyed`` holds one row per distinct key (aggregate first).  The output
    keeps ``key`` and adds ``cum_<col>`` for each value column.
    """
    ranges = ranges or _range_count(keyed)
    probs = [i / ranges for i in range(1, ranges)]
    # Boundaries come back to the driver: at most ``ranges - 1`` numbers.
    cuts = keyed.approxQuantile(key, probs, 1.0 / (10 * ranges)) if probs else []
    bucketed = bucketize(keyed, key, "_range", cuts)
    totals = bucketed.groupBy("_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    above = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: a bounded table, so the single-partition window and
    # the broadcast below stay small whatever the input size.
    offsets = totals.select("_range", *[F.coalesce(F.sum(f"_t_{c}").over(above), F.lit(0))
                                        .alias(f"_o_{c}") for c in value_cols])
    local = Window.partitionBy("_range").orderBy(F.col(key).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (bucketed.join(F.broadcast(offsets), "_range")
            .select(key, *[c for c in keyed.columns if c != key],
                    *[(F.sum(c).over(local) + F.col(f"_o_{c}")).alias(f"cum_{c}")
                      for c in value_cols]))
