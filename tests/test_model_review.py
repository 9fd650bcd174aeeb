"""What flags rest on and what a new model changes, with a small model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.plans import model_review, training
from riskloom.schema import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def inputs(spark):
    return jobs._inputs(spark, data_dir("sf0.01")).persist()


@pytest.fixture(scope="module")
def model(inputs):
    return training.fit_model(inputs.where("split = 'train'"), training.BoostingParams(trees=8, depth=4))


def test_usual_values(inputs):
    train = inputs.where("split = 'train'").toPandas()
    usual = model_review.usual_values(inputs.where("split = 'train'"))
    assert list(sorted(usual)) == sorted(NUMERIC_INPUTS + CATEGORICAL_INPUTS)
    for c in NUMERIC_INPUTS:
        assert usual[c] == pytest.approx(train[c].astype(float).mean())
    for c in CATEGORICAL_INPUTS:
        assert usual[c] == min(train[c].mode())


def test_flags_are_explained_one_input_at_a_time(spark, inputs, model):
    usual = model_review.usual_values(inputs.where("split = 'train'"))
    test = inputs.where("split = 'test'")
    rows = model_review.explain_flags(test.unionByName(test), usual, model).toPandas()
    scored = training.score(test, model).where("fraud_prediction = 1").dropDuplicates(["idx"]).toPandas().set_index("idx")
    assert len(scored) and set(rows["idx"]) == set(scored.index)
    assert (rows.groupby("idx")["rank"].apply(sorted).map(lambda r: r == list(range(1, 15)))).all()
    assert (rows["fraud_probability"] - rows["drop"]).between(0, 1).all()
    assert rows.groupby("input")["drop"].mean().max() > 0
    for name in ("log_amt", "category"):
        changed = test.withColumn(name, F.lit(usual[name]))
        without = training.score(changed, model).toPandas().drop_duplicates("idx").set_index("idx")["fraud_probability"]
        for r in rows[rows["input"] == name].itertuples():
            assert r.fraud_probability - r.drop == pytest.approx(without[r.idx])
    by_rank = rows.sort_values(["idx", "rank"])
    assert (by_rank.groupby("idx")["drop"].diff().dropna() <= 0).all()
    for r in rows[rows["input"] == "category"].itertuples():
        if scored.loc[r.idx, "category"] == usual["category"]:
            assert r.drop == 0
