"""The fraud flag rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag threshold of the scorer: low on purpose, since catching fraud matters
# more than the cost of a false alarm.
DEFAULT_THRESHOLD = 0.3


def flag_at_threshold(p, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """1 when the probability is at least the threshold, else 0; NaN and null give 0."""
    c = F.col(p) if isinstance(p, str) else p
    return F.when(c.isNotNull() & ~F.isnan(c) & (c >= F.lit(float(threshold))), 1).otherwise(0).cast("int")
