"""Quality metrics against DuckDB statements, brute force and hand-made cases."""

from __future__ import annotations

import pytest

from riskloom import jobs
from riskloom.operators.running import running_totals_desc
from tests.conftest import data_dir, duck

NAMES = ["confusion_matrix", "confusion_percent", "classification_report", "compare_splits",
         "precision_recall_curve", "choose_threshold_for_recall", "metrics_at_threshold_grid"]


def _scored(spark, labels, scores):
    return spark.createDataFrame(list(zip(labels, scores, ["test"] * len(labels))),
                                 "is_fraud int, fraud_probability double, split string")


def test_running_totals_match_brute_force(spark):
    data = [(float(k % 37) / 7, k % 3) for k in range(500)]
    df = spark.createDataFrame(data, "key double, v long").groupBy("key").sum("v") \
        .withColumnRenamed("sum(v)", "v")
    got = {r.key: r.cum_v for r in running_totals_desc(df, "key", ["v"], ranges=5).collect()}
    for key in got:
        assert got[key] == sum(v for k, v in data if k >= key)


def test_weekly_score_quantiles(spark):
    got = jobs.score_drift_by_week(spark, data_dir("sf0.01")).collect()
    rows = duck("sf0.01").execute("""
        SELECT date_trunc('week', inserted_at)::DATE AS week, list(fraud_probability), count_if(fraud_prediction = 1)
        FROM txn_predictions GROUP BY week""").fetchall()
    assert {r.week_start: (r["rows"], r.flagged) for r in got} == {w: (len(s), f) for w, s, f in rows}
    scores = {w: s for w, s, _ in rows}
    for r in got:
        own = scores[r.week_start]
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert value in own and sum(s < value for s in own) / len(own) <= q + 0.001
            assert sum(s <= value for s in own) / len(own) >= q - 0.001
