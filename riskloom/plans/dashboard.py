"""Monitoring queries over the stored predictions table.

Each live panel keeps the rows whose insert time lies in a chosen range, both
ends included, and then counts, bands or lists them.  The range filter is on
the bare ``inserted_at`` column so that it reaches the Parquet scan as a
pushed filter; only the columns a panel needs are read.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import (
    ALL_BANDS, FLAGGED_BANDS, amount_band, band_order, bucket_start_ms, hour_start,
)
from riskloom.schema import PREDICTION_COLUMNS


def _ts(value) -> F.Column:
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def _as_datetime(value) -> datetime:
    return value if isinstance(value, datetime) else datetime.strptime(value, "%Y-%m-%d %H:%M:%S")


def in_time_range(df: DataFrame, start, end, column: str = "inserted_at",
                  max_insert_delay: timedelta | None = None) -> DataFrame:
    """Rows with ``start <= column <= end``.

    On the month-partitioned predictions table, ``max_insert_delay`` (the
    longest time between an event and its insert) also bounds the event month,
    so only the months that can hold such inserts are scanned.
    """
    rows = df.where((F.col(column) >= _ts(start)) & (F.col(column) <= _ts(end)))
    if max_insert_delay is not None and "event_month" in df.columns:
        first = _as_datetime(start) - max_insert_delay
        last = _as_datetime(end)
        rows = rows.where(F.col("event_month").between(first.year * 100 + first.month,
                                                       last.year * 100 + last.month))
    return rows


def flagged_only(df: DataFrame) -> DataFrame:
    """Rows stored with ``fraud_prediction = 1``."""
    return df.where(F.col("fraud_prediction") == 1)


def _histogram(df: DataFrame, bands) -> DataFrame:
    return (df.select(amount_band("amt", bands).alias("log_range"),
                      band_order("amt", bands).alias("band"))
            .groupBy("band", "log_range").agg(F.count(F.lit(1)).alias("transactions"))
            .orderBy("band").select("log_range", "transactions"))


def amount_histogram(df: DataFrame, start, end, bands=ALL_BANDS) -> DataFrame:
    """Transactions per amount band inserted in the range, lowest band first."""
    return _histogram(in_time_range(df, start, end), bands)


def flagged_amount_histogram(df: DataFrame, start, end, bands=FLAGGED_BANDS) -> DataFrame:
    """Flagged transactions per amount band inserted in the range."""
    return _histogram(flagged_only(in_time_range(df, start, end)), bands)


def _over_time(df: DataFrame, seconds: int, column: str) -> DataFrame:
    return (df.select(bucket_start_ms(column, seconds).alias("t"))
            .groupBy("t").agg(F.count(F.lit(1)).alias("count")).orderBy("t"))


def transactions_over_time(df: DataFrame, start, end, seconds: int = 30,
                           column: str = "inserted_at") -> DataFrame:
    """Rows per epoch-aligned bucket of insert time (``t`` in epoch ms); no gap filling."""
    return _over_time(in_time_range(df, start, end, column), seconds, column)


def flagged_over_time(df: DataFrame, start, end, seconds: int = 30,
                      column: str = "inserted_at") -> DataFrame:
    """Flagged rows per bucket of insert time."""
    return _over_time(flagged_only(in_time_range(df, start, end, column)), seconds, column)


def total_transactions(df: DataFrame, start, end, now) -> DataFrame:
    """One row: the query time and the number of rows in range (0 when none)."""
    return (in_time_range(df, start, end).agg(F.count(F.lit(1)).alias("count"))
            .select(_ts(now).alias("t"), "count"))


def flagged_count(df: DataFrame, start, end) -> DataFrame:
    """One row: the number of flagged rows in range."""
    return flagged_only(in_time_range(df, start, end)).agg(F.count(F.lit(1)).alias("count"))


def flagged_locations(df: DataFrame, start, end) -> DataFrame:
    """Every flagged row in range with all stored columns, for the map."""
    return flagged_only(in_time_range(df, start, end)).select(*PREDICTION_COLUMNS)


def flagged_details(df: DataFrame, start, end) -> DataFrame:
    """Flagged rows in range, oldest insert first, with the columns an analyst reviews."""
    return (flagged_only(in_time_range(df, start, end))
            .orderBy("inserted_at", "idx", "trans_num")
            .select("inserted_at", F.col("trans_date_trans_time").alias("timestamp"),
                    "trans_num", "first", "last", "state",
                    F.col("amt").alias("amount"), "fraud_probability"))


def flagged_per_hour(df: DataFrame) -> DataFrame:
    """Flagged rows per event-time hour over the whole table."""
    return (flagged_only(df).select(hour_start("trans_date_trans_time").alias("time"))
            .groupBy("time").agg(F.count(F.lit(1)).alias("frauds")).orderBy("time"))


def all_time_counts(df: DataFrame) -> DataFrame:
    """One row: all rows and flagged rows over the whole table."""
    return df.agg(F.count(F.lit(1)).alias("total"),
                  F.count_if(F.col("fraud_prediction") == 1).cast("bigint").alias("flagged"))


def flagged_density(df: DataFrame, start, end, cell_deg: float = 0.5) -> DataFrame:
    """Flagged rows in range per grid cell of cardholder position."""
    d = F.lit(float(cell_deg))
    return (flagged_only(in_time_range(df, start, end))
            .select(F.floor(F.col("lat") / d).cast("bigint").alias("cell_lat"),
                    F.floor(F.col("long") / d).cast("bigint").alias("cell_long"))
            .groupBy("cell_lat", "cell_long").agg(F.count(F.lit(1)).alias("flagged")))


def flagged_share_by_category(df: DataFrame, start, end) -> DataFrame:
    """Per merchant category in range: rows, flagged rows, flagged share and flagged amount.

    Shows where alerts concentrate; categories are taken exactly as stored.
    """
    flag = F.col("fraud_prediction") == 1
    return (in_time_range(df, start, end).groupBy("category").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(flag).alias("flagged"),
        F.sum(F.when(flag, F.col("amt"))).alias("flagged_amount"))
        .select("category", "transactions", "flagged",
                (F.col("flagged") / F.col("transactions")).alias("flagged_share"),
                F.coalesce("flagged_amount", F.lit(0.0)).alias("flagged_amount")))
