"""Model features, defined once for training, evaluation and serving.

Input rows are typed transactions (event time as ``timestamp_ntz``, birth date
as ``date``).  Calendar, distance and log features are plain projections; the
per-card history needs one window pass (see
:mod:`riskloom.operators.card_history`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import (
    age_years, day_of_week, haversine_km, hour_of_day, hour_start, is_night, is_weekend,
    safe_log1p,
)
from riskloom.operators.card_history import DEFAULT_MAX_CHUNK_ROWS, card_history
from riskloom.schema import CATEGORICAL_INPUTS, LABEL, NUMERIC_INPUTS

TS = "trans_date_trans_time"
# Rows per micro-batch of the live scorer; serving's card history restarts
# in every batch, and history replays cut batches by row number.
SERVING_BATCH_ROWS = 3000


def calendar_columns() -> dict[str, F.Column]:
    return {
        "age": age_years(TS, "dob"),
        "hour": hour_of_day(TS),
        "day_of_week": day_of_week(TS),
        "is_night": is_night(TS),
        "is_weekend": is_weekend(TS),
    }


def with_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns(calendar_columns())


def with_distance_logs(df: DataFrame) -> DataFrame:
    d = haversine_km("lat", "long", "merch_lat", "merch_long")
    return (df.withColumn("distance_user_to_merch", d)
            .withColumns({"log_amt": safe_log1p("amt"), "log_city_pop": safe_log1p("city_pop"),
                          "log_distance": safe_log1p("distance_user_to_merch")}))


def calendar_features(df: DataFrame) -> DataFrame:
    return with_calendar(df).select("idx", "age", "hour", "day_of_week", "is_night", "is_weekend")


def distance_log_features(df: DataFrame) -> DataFrame:
    return with_distance_logs(df).select("idx", "distance_user_to_merch", "log_amt",
                                         "log_city_pop", "log_distance")


def with_card_history(df: DataFrame, scope: list[str],
                      max_chunk_rows: int = DEFAULT_MAX_CHUNK_ROWS,
                      rows_bound: int | None = None) -> DataFrame:
    """Add ``user_id``, ``tx_count_user`` and ``amt_mean_user`` within ``scope`` and card."""
    return card_history(df.withColumn("user_id", F.col("cc_num").cast("string")), scope,
                        card="user_id", order=(TS, "idx"), max_chunk_rows=max_chunk_rows,
                        rows_bound=rows_bound)


def with_batch(df: DataFrame, rows: int = SERVING_BATCH_ROWS) -> DataFrame:
    return df.withColumn("batch", F.floor(F.col("idx") / F.lit(rows)).cast("bigint"))


def card_history_features(df: DataFrame, max_chunk_rows: int = DEFAULT_MAX_CHUNK_ROWS) -> DataFrame:
    """Whole-history card features per (split, card), as training sees them."""
    return with_card_history(df, ["split"], max_chunk_rows).select(
        "idx", "split", "user_id", "tx_count_user", "amt_mean_user")


def batch_card_history_features(df: DataFrame,
                                max_chunk_rows: int = DEFAULT_MAX_CHUNK_ROWS) -> DataFrame:
    """Card features that restart in every serving batch of ``SERVING_BATCH_ROWS`` rows."""
    return with_card_history(with_batch(df), ["batch"], max_chunk_rows).select(
        "idx", "batch", "user_id", "tx_count_user", "amt_mean_user")


def with_model_inputs(df: DataFrame, scope: list[str] | None = None,
                      max_chunk_rows: int = DEFAULT_MAX_CHUNK_ROWS,
                      rows_bound: int | None = None) -> DataFrame:
    """All feature columns added to typed rows, history scoped by ``scope``."""
    return with_card_history(with_distance_logs(with_calendar(df)),
                             ["split"] if scope is None else scope,
                             max_chunk_rows, rows_bound)


def build_model_inputs(df: DataFrame, max_chunk_rows: int = DEFAULT_MAX_CHUNK_ROWS,
                       keep: list[str] | None = None) -> DataFrame:
    """The fourteen model inputs and the label per row, history per split, and the columns ``keep``."""
    return with_model_inputs(df, ["split"], max_chunk_rows).select(
        "idx", "split", *NUMERIC_INPUTS, *CATEGORICAL_INPUTS, LABEL, *(keep or []))


def training_serving_skew(df: DataFrame, max_chunk_rows: int = DEFAULT_MAX_CHUNK_ROWS) -> DataFrame:
    """Per row: whole-split history minus batch-scoped history.

    Both windows run over the same rows; the second is keyed by batch, so a
    batch-sized group never needs chunking.  Repeated rows take adjacent
    places in both orders, and a row id fixed at the scan keeps the copies in
    the same order in both, so each copy is compared with itself.
    """
    rows = df.withColumns({"user_id": F.col("cc_num").cast("string"),
                           "_row": F.monotonically_increasing_id()})
    whole = card_history(rows, ["split"], card="user_id", order=(TS, "idx", "_row"),
                         max_chunk_rows=max_chunk_rows)
    both = card_history(with_batch(whole), ["batch"], card="user_id", order=(TS, "idx", "_row"),
                        max_chunk_rows=max_chunk_rows, count_col="_bcount", mean_col="_bmean")
    return both.select("idx", (F.col("tx_count_user") - F.col("_bcount")).cast("int")
                       .alias("count_gap"),
                       (F.col("amt_mean_user") - F.col("_bmean")).alias("mean_gap"))


def numeric_input_drift(inputs: DataFrame) -> DataFrame:
    """Count, mean and population deviation of each numeric input per split.

    One aggregate pass per split computes all thirty statistics; only the
    two aggregated rows are unpivoted.
    """
    aggs = []
    for c in NUMERIC_INPUTS:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n_{c}"), F.avg(x).alias(f"m_{c}"),
                 F.stddev_pop(x).alias(f"s_{c}")]
    per_split = inputs.groupBy("split").agg(*aggs)
    return per_split.select("split", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"n_{c}").alias("n"),
                 F.col(f"m_{c}").alias("mean"), F.col(f"s_{c}").alias("stddev"))
        for c in NUMERIC_INPUTS])).alias("f")).select("split", "f.*")


def unseen_category_values(df: DataFrame) -> DataFrame:
    """Categorical values of test rows that no training row has, with test counts."""
    stacked = df.select("split", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
        for c in CATEGORICAL_INPUTS])).alias("f")).select("split", "f.*") \
        .where(F.col("value").isNotNull())
    counts = stacked.groupBy("column", "value").agg(
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.count_if(F.col("split") == "train").alias("train_rows"))
    return counts.where((F.col("test_rows") > 0) & (F.col("train_rows") == 0)).select(
        "column", "value", F.col("test_rows").cast("bigint"))


def class_balance_by_split(df: DataFrame) -> DataFrame:
    """Rows, frauds, legit rows and fraud share per split."""
    return df.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("frauds"),
        F.count_if(F.col(LABEL) == 0).alias("legit"),
    ).withColumn("fraud_share", F.col("frauds") / F.col("rows"))


def fraud_bursts(df: DataFrame, min_frauds: int = 2) -> DataFrame:
    """Cards with at least ``min_frauds`` labelled frauds in one event-time hour.

    Fraud tends to come in bursts on a few cards; this lists them, per split,
    with all of the card's transactions in that hour.  The grouping key is
    (split, card, hour), so even a pooled card spreads over many groups and
    partial aggregation keeps the shuffle small.
    """
    return (df.groupBy("split", F.col("cc_num").alias("user_id"), hour_start(TS).alias("hour"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_if(F.col(LABEL) == 1).alias("frauds"))
            .where(F.col("frauds") >= F.lit(min_frauds)))


def _record_before(rows: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` and day: rows and frauds of all earlier days.

    Rows are summed per day first, so a value that holds much of the table is a few
    thousand rows to the window.
    """
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.where(F.col(key).isNotNull()).groupBy(key, "day")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("frauds")))
    return days.select(key, "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{key}_{c}")
                                     for c in ("rows", "frauds")])


def prior_fraud_features(history: DataFrame) -> DataFrame:
    """What was known of a transaction's merchant and card before the day it happened.

    Labels arrive the day after the event, so rows of the same day or later never count.
    Rows equal in ``idx`` are copies and count once.  Without a merchant its three columns
    are null; ``merchant_fraud_share`` is null for a merchant's first day.
    """
    rows = (history.select("idx", "merchant", "cc_num", LABEL, F.to_date(TS).alias("day"))
            .dropDuplicates(["idx"]))
    share = F.when(F.col("merchant_rows") > 0, F.col("merchant_frauds") / F.col("merchant_rows"))
    # Joined on the day as well, so the rows of one large merchant spread over many tasks.
    return (rows.join(_record_before(rows, "merchant"), ["merchant", "day"], "left")
            .join(_record_before(rows, "cc_num"), ["cc_num", "day"], "left")
            .select("idx", "merchant_rows", "merchant_frauds", share.alias("merchant_fraud_share"),
                    F.coalesce("cc_num_frauds", F.lit(0)).alias("card_frauds")))
