"""History validation and model features against DuckDB and hand-made cases."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.functions import haversine_km, safe_log1p
from riskloom.operators.card_history import _with_chunks, card_history
from riskloom.plans import features
from riskloom.sources import history
from tests.conftest import data_dir, normalise

NAMES = ["load_labelled_history", "history_quarantine", "calendar_features",
         "distance_log_features", "card_history_features", "batch_card_history_features",
         "build_model_inputs", "training_serving_skew", "numeric_input_drift",
         "unseen_category_values", "class_balance_by_split", "fraud_bursts", "common_purchase_points",
         "prior_fraud_features", "alert_cases"]


def test_load_plus_quarantine_is_input(spark):
    raw = jobs._raw_history(spark, data_dir("odd"))
    assert history.load_labelled_history(raw).count() + history.history_quarantine(raw).count() \
        == raw.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_chunked_history_equals_single_window(spark, scale):
    rows = jobs._history(spark, data_dir(scale))
    plain = features.card_history_features(rows)
    chunked = features.card_history_features(rows, max_chunk_rows=7)
    assert Counter(normalise(plain.collect())) == Counter(normalise(chunked.collect()))


def _one_card(spark, amts, times=None, idxs=None):
    n = len(amts)
    times = times or [f"2025-01-01 00:00:{i:02d}" for i in range(n)]
    idxs = idxs or list(range(n))
    df = spark.createDataFrame(list(zip(idxs, times, amts)), "idx long, ts string, amt double")
    return df.select("idx", F.col("ts").cast("timestamp_ntz").alias("trans_date_trans_time"),
                     F.lit("c1").alias("cc_num"), "amt", F.lit("train").alias("split"))


def test_a_burst_within_one_second_is_split(spark):
    # Made up: one card with 900 rows in the same second, and a few before and after.
    times = ["2025-01-01 00:00:00"] * 20 + ["2025-01-02 00:00:00"] * 900 + ["2025-03-01 00:00:00"] * 20
    df = spark.createDataFrame([("train", "c", t, i, float(i)) for i, t in enumerate(times)],
                               "split string, cc_num string, t string, idx long, amt double").withColumn(
        "trans_date_trans_time", F.col("t").cast("timestamp_ntz")).drop("t")
    heavy = df.groupBy("split", "cc_num").agg(F.count("*").alias("_n")).collect()
    rows = df.withColumn("_t", F.unix_micros(F.col("trans_date_trans_time").cast("timestamp")))
    sizes = _with_chunks(rows, heavy, ["split", "cc_num"], ("trans_date_trans_time", "idx"), 100).groupBy("_chunk").count()
    assert max(r["count"] for r in sizes.collect()) <= 200
    out = card_history(df, ["split"], max_chunk_rows=100).collect()
    assert sorted((r.idx, r.tx_count_user) for r in out) == [(i, i) for i in range(940)]
    assert {r.idx: r.amt_mean_user for r in out}[500] == sum(range(491, 501)) / 10


@pytest.mark.parametrize("chunk", [4_000_000, 1, 2, 3])
def test_rolling_mean_and_count(spark, chunk):
    df = _one_card(spark, [float(i) for i in range(1, 13)])
    out = {r.idx: r for r in card_history(df, ["split"], max_chunk_rows=chunk).collect()}
    assert [out[i].tx_count_user for i in range(12)] == list(range(12))
    assert out[0].amt_mean_user == 1.0 and out[9].amt_mean_user == 5.5
    assert out[10].amt_mean_user == 6.5 and out[11].amt_mean_user == 7.5


def test_nan_amount_keeps_its_place(spark):
    df = _one_card(spark, [1.0, float("nan"), 3.0])
    means = [r.amt_mean_user for r in card_history(df, ["split"]).orderBy("idx").collect()]
    assert means == [1.0, 1.0, 2.0]


def test_ties_broken_by_idx(spark):
    df = _one_card(spark, [1.0, 2.0], times=["2025-01-01 00:00:00"] * 2, idxs=[7, 3])
    out = {r.idx: r.tx_count_user for r in card_history(df, ["split"]).collect()}
    assert out == {3: 0, 7: 1}


def test_calendar_edges(spark):
    df = spark.createDataFrame(
        [(1, "2020-06-10 12:00:00", "1980-06-21"), (2, "2020-06-11 12:00:00", "1980-06-21"),
         (3, "2024-01-07 05:59:59", None), (4, "2024-01-08 22:00:00", None)],
        "idx long, ts string, dob string").select(
        "idx", F.col("ts").cast("timestamp_ntz").alias("trans_date_trans_time"),
        F.col("dob").cast("date").alias("dob"))
    out = {r.idx: r for r in features.calendar_features(df).collect()}
    assert out[1].age == 39 and out[2].age == 40 and out[3].age is None
    assert (out[3].day_of_week, out[3].is_weekend, out[3].is_night) == (6, 1, 1)
    assert (out[4].day_of_week, out[4].is_weekend, out[4].is_night) == (0, 0, 1)


def test_distance_examples(spark):
    df = spark.createDataFrame(
        [(1, 0.0, 0.0, 0.0, 1.0), (2, 40.0, -75.0, 41.0, -74.0), (3, 0.0, 0.0, 0.0, 180.0),
         (4, None, 0.0, 0.0, 1.0)], "idx long, lat double, long double, merch_lat double, "
        "merch_long double").withColumn("amt", F.lit(-1.0)).withColumn("city_pop", F.lit(0))
    out = {r.idx: r for r in features.distance_log_features(df).collect()}
    assert round(out[1].distance_user_to_merch, 6) == 111.194927
    assert round(out[2].distance_user_to_merch, 6) == 139.688635
    assert round(out[3].distance_user_to_merch, 6) == 20015.086796
    assert out[4].distance_user_to_merch is None and out[1].log_amt is None
    assert out[1].log_city_pop == 0.0


def test_nan_coordinate_gives_no_distance(spark):
    row = spark.createDataFrame([(float("nan"), 1.0)], "a double, b double").select(
        F.isnan(haversine_km("a", "b", "b", "b")).alias("nan"),
        safe_log1p(haversine_km("a", "b", "b", "b")).alias("log")).first()
    assert row.nan and row.log is None
