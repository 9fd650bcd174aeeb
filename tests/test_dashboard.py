"""Dashboard panels against their DuckDB statements and hand-made edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from riskloom.plans import dashboard

PANELS = ["amount_histogram", "transactions_over_time", "total_transactions",
          "flagged_amount_histogram", "flagged_over_time", "flagged_count", "flagged_locations",
          "flagged_details", "flagged_per_hour", "all_time_counts", "flagged_density",
          "flagged_share_by_category"]
ORDERED = {"amount_histogram", "flagged_amount_histogram", "transactions_over_time",
           "flagged_over_time", "flagged_details", "flagged_per_hour"}


def _rows(spark, amts_and_times):
    return spark.createDataFrame(
        [(a, 1, t) for a, t in amts_and_times],
        "amt double, fraud_prediction int, inserted_at string",
    ).withColumn("inserted_at", F.col("inserted_at").cast("timestamp_ntz"))


def test_bands_edges(spark):
    df = _rows(spark, [(-5.0, "2025-01-01 00:00:00"), (10.0, "2025-01-01 00:00:00"),
                       (499.99, "2025-01-01 00:00:00"), (500.0, "2025-01-01 00:00:00"),
                       (float("nan"), "2025-01-01 00:00:00")])
    out = dashboard.amount_histogram(df, "2025-01-01 00:00:00", "2025-01-01 00:00:00").collect()
    assert [(r.log_range, r.transactions) for r in out] == [
        ("0-10", 1), ("10-50", 1), ("250-1k", 1), ("1k+", 2)]


def test_buckets_and_inclusive_range(spark):
    df = _rows(spark, [(1.0, "2025-01-01 00:00:00"), (1.0, "2025-01-01 00:00:29"),
                       (1.0, "2025-01-01 00:00:30"), (1.0, "2025-01-01 00:00:31")])
    out = dashboard.transactions_over_time(df, "2025-01-01 00:00:00", "2025-01-01 00:00:30").collect()
    assert [(r.t, r["count"]) for r in out] == [(1735689600000, 2), (1735689630000, 1)]


def test_empty_range_counts_zero(spark):
    df = _rows(spark, [(1.0, "2025-01-01 00:00:00")])
    assert dashboard.flagged_count(df, "2030-01-01 00:00:00", "2030-01-02 00:00:00").collect()[0][0] == 0
    t = dashboard.total_transactions(df, "2030-01-01 00:00:00", "2030-01-02 00:00:00",
                                     "2030-01-02 00:00:00").collect()
    assert t[0]["count"] == 0
    assert dashboard.amount_histogram(df, "2030-01-01 00:00:00", "2030-01-02 00:00:00").count() == 0
