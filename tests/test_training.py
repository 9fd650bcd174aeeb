"""Preprocessing tables, folds and the model pipeline."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.operators import boosting
from riskloom.operators.folds import stratified_folds
from riskloom.plans import training
from riskloom.schema import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from tests.conftest import data_dir

NAMES = ["fit_standard_scaler", "standardize_inputs", "category_vocabulary", "one_hot_positions",
         "assemble_feature_vectors"]
SMALL = training.BoostingParams(trees=4, depth=3)


def test_scaler_examples(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = {r.feature: r for r in training.scaler_statistics(df, ["a", "b"]).collect()}
    assert stats["a"].mean == 2.0 and round(stats["a"].scale, 6) == 0.816497
    assert stats["b"].scale == 1.0
    model = training.NumericScaler(["a", "b"], ["za", "zb"]).fit(df)
    out = sorted((round(r.za, 6), r.zb) for r in model.transform(df).collect())
    assert out == [(-1.224745, 0.0), (0.0, 0.0), (1.224745, 0.0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_folds_balance_and_determinism(spark, scale):
    train = jobs._train_inputs(spark, data_dir(scale))
    a = stratified_folds(train, "is_fraud", 3, 42).select("idx", "is_fraud", "fold")
    b = stratified_folds(train.repartition(5), "is_fraud", 3, 42).select("idx", "is_fraud", "fold")
    rows = a.collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, b.collect()))
    for label in (0, 1):
        sizes = Counter(r.fold for r in rows if r.is_fraud == label)
        if sizes:
            assert max(sizes.values()) - min(sizes.get(f, 0) for f in range(3)) <= 1


@pytest.fixture(scope="module")
def small_model(spark):
    train = jobs._train_inputs(spark, data_dir("sf0.01"))
    return training.fit_model(train, SMALL)


def test_model_scores_in_range_and_survive_save(spark, small_model, tmp_path):
    test = jobs._inputs(spark, data_dir("odd")).where("split = 'test'")
    scored = training.score(test, small_model)
    path = str(tmp_path / "m")
    training.save_model(small_model, path)
    again = training.score(test, training.load_model(path))
    a = sorted(r.fraud_probability for r in scored.collect())
    b = sorted(r.fraud_probability for r in again.collect())
    assert a == b and all(0.0 <= p <= 1.0 for p in a)
    assert scored.count() == test.count()


def test_assembled_entries_match_pipeline_vectors(spark, small_model):
    rows = jobs._inputs(spark, data_dir("sf0.01"))
    got = jobs.assemble_feature_vectors(spark, data_dir("sf0.01"))
    # The vectors that Spark ML assembles from the fitted scaling and indexes.
    encoded = [f"{c}_onehot" for c in CATEGORICAL_INPUTS]
    vec = small_model.stages[1].transform(small_model.stages[0].transform(rows))
    vec = OneHotEncoder(inputCols=training.INDEXED, outputCols=encoded, dropLast=True).fit(vec).transform(vec)
    vec = VectorAssembler(inputCols=training.SCALED + encoded, outputCol="features").transform(vec)
    want = Counter()
    for r in vec.select("idx", "split", vector_to_array("features").alias("v")).collect():
        for i, x in enumerate(r.v):
            if x != 0:
                want[(r.idx, r.split, i, round(x, 6), len(r.v))] += 1
    have = Counter((r.idx, r.split, r.position, round(r.value, 6), r.size) for r in got.collect())
    assert have == want


def test_unseen_and_null_categories_are_scored(spark, small_model):
    rows = jobs._inputs(spark, data_dir("sf0.01")).limit(3)
    odd = rows.withColumns({"job": F.lit("never seen"), "gender": F.lit(None).cast("string")})
    scores = [r.fraud_probability for r in training.score(odd, small_model).collect()]
    assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)


def test_a_bounded_fit_keeps_the_frauds(spark):
    inputs = jobs._train_inputs(spark, data_dir("sf0.1"))
    model = training.fit_model(inputs, training.BoostingParams(trees=20, depth=4, most_rows=2000))
    got = training.score(jobs._inputs(spark, data_dir("sf0.1")).where("split = 'test'"), model).agg(
        F.avg(F.when(F.col("is_fraud") == 1, F.col("fraud_probability"))),
        F.avg(F.when(F.col("is_fraud") == 0, F.col("fraud_probability")))).first()
    assert got[0] > 5 * got[1]


def test_trees_separate_numbers_and_categories():
    random = np.random.default_rng(1)
    x = np.column_stack([random.normal(size=2000), random.integers(0, 9, 2000)])
    y = ((x[:, 0] > 1) | (x[:, 1] == 4)).astype(float)
    trees = boosting.fit(x, y, categories=[False, True], trees=30, depth=3)
    assert ((trees.probability(x) >= 0.5) == y).mean() > 0.99
    again = boosting.Trees.from_lists(trees.to_lists())
    assert (again.probability(x) == trees.probability(x)).all()
    assert len(trees.probability(x[:0])) == 0


def test_trees_respect_the_sign_of_a_column():
    random = np.random.default_rng(2)
    x = random.normal(size=(3000, 2))
    y = (np.sin(3 * x[:, 0]) + x[:, 1] > 0).astype(float)
    trees = boosting.fit(x, y, signs=[1, 0], trees=40, depth=4)
    grid = np.column_stack([np.linspace(-3, 3, 200), np.full(200, 0.3)])
    assert (np.diff(trees.probability(grid)) >= 0).all()


def test_several_tasks_grow_the_trees(spark):
    inputs = jobs._train_inputs(spark, data_dir("sf0.01"))
    pipeline = training.build_pipeline(training.BoostingParams(trees=8, depth=4, together=4))
    rows = training.with_class_weight(inputs, 10.0)
    for stage in pipeline.getStages()[:2]:
        rows = stage.fit(rows).transform(rows)
    booster = pipeline.getStages()[2]
    rows = rows.select(*[F.col(c).cast("double") for c in (*training.TREE_INPUTS, "is_fraud", training.WEIGHT)])
    group = f"trees-{id(rows)}"
    spark.sparkContext.setJobGroup(group, "one round of trees")
    grown = booster._grow(rows.withColumn("share", F.lit(1.0)), boosting.Trees.none(-3.0), range(4))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    assert len(grown) == 4 and len({str(t.to_lists()) for t in grown}) == 4
    assert tracker.getStageInfo(max(stages)).numTasks == 4


def test_trees_put_together_count_as_their_mean():
    random = np.random.default_rng(3)
    x = random.normal(size=(500, 2))
    parts = [boosting.fit(x, (x[:, k] > 0).astype(float), trees=2, depth=3, seed=k) for k in (0, 1)]
    both = boosting.Trees.none(0.5).and_mean_of(parts, 0.8)
    wanted = 0.5 + 0.4 * sum(t.scores(x) - t.base for t in parts)
    assert np.allclose(both.scores(x), wanted)
    assert (boosting.Trees.none(0.5).scores(x) == 0.5).all()


def test_numeric_inputs_listed_once():
    assert len(NUMERIC_INPUTS) == 10 and len(set(NUMERIC_INPUTS)) == 10


def test_held_out_quality_of_a_small_model(spark):
    # A reduced model must already separate frauds on held-out rows; the
    # production settings are larger still.
    inputs = jobs._inputs(spark, data_dir("sf0.1"))
    model = training.fit_model(inputs.where("split = 'train'"),
                               training.BoostingParams(trees=20, depth=6))
    scored = training.score(inputs.where("split = 'test'"), model)
    r = scored.agg(F.count_if((F.col("is_fraud") == 1) & (F.col("fraud_prediction") == 1)).alias("tp"),
                   F.count_if(F.col("is_fraud") == 1).alias("pos"),
                   F.count_if(F.col("fraud_prediction") == 1).alias("flagged")).first()
    assert r.pos >= 30
    assert r.tp / r.pos >= 0.4 and r.tp / r.flagged >= 0.1


def test_two_point_grid_picks_the_best(spark):
    train = jobs._train_inputs(spark, data_dir("sf0.01"))
    grid = [training.BoostingParams(trees=3, depth=3),
            training.BoostingParams(trees=3, depth=2, positive_weight=5.0)]
    result = training.grid_search(train, grid)
    assert len(result.mean_recall) == 2 and all(0 <= r <= 1 for r in result.mean_recall)
    assert result.mean_recall[result.best] == max(result.mean_recall)
    assert result.best == min(i for i, r in enumerate(result.mean_recall)
                              if r == max(result.mean_recall))


def test_backtest_learns_only_from_earlier_months(spark):
    from riskloom.sources import history
    rows = history.load_labelled_history(jobs._raw_history(spark, data_dir("sf0.01")))
    cuts = ["2025-01-01 00:00:00", "2025-04-01 00:00:00", "2025-06-01 00:00:00"]
    found = training.backtest(rows, cuts, training.BoostingParams(trees=4, depth=3)).collect()
    # Nothing comes before the first cut, so it has no model.
    assert {(str(r.train_before), str(r.test_month)) for r in found} == {
        ("2025-04-01", "2025-04-01"), ("2025-04-01", "2025-05-01"), ("2025-04-01", "2025-06-01"), ("2025-06-01", "2025-06-01")}
    months = {str(r.m): (r.n, r.f) for r in rows.groupBy(F.trunc(F.col("trans_date_trans_time").cast("date"), "month").alias("m"))
              .agg(F.count("*").alias("n"), F.count_if(F.col("is_fraud") == 1).alias("f")).collect()}
    for r in found:
        assert (r.rows, r.frauds) == months[str(r.test_month)]
        assert r.precision == (r.true_positives / r.flagged if r.flagged else 0)
        assert r.recall == (r.true_positives / r.frauds if r.frauds else 0)


def test_rows_keep_their_score_between_rounds(spark, monkeypatch):
    seen, grow = [], training.TreeBooster._grow

    def noted(self, rows, *others):
        seen.append((rows.agg(F.countDistinct("score")).first()[0], len(rows._jdf.queryExecution().toString())))
        return grow(self, rows, *others)

    monkeypatch.setattr(training.TreeBooster, "_grow", noted)
    train = jobs._train_inputs(spark, data_dir("sf0.001"))
    training.fit_model(train, training.BoostingParams(trees=12, depth=2, together=1))
    scores, lengths = zip(*seen)
    assert scores[0] == 1 and min(scores[1:]) > 1
    # What a round has to plan grows by the same little with each round.
    assert lengths[-1] - lengths[-2] <= 2 * (lengths[3] - lengths[2]) + 100


def test_few_training_rows_still_use_all_cores(spark, monkeypatch):
    seen, grow = [], training.TreeBooster._grow

    def noted(self, rows, *others):
        seen.append(rows.rdd.getNumPartitions())
        return grow(self, rows, *others)

    monkeypatch.setattr(training.TreeBooster, "_grow", noted)
    training.fit_model(jobs._train_inputs(spark, data_dir("sf0.01")), training.BoostingParams(trees=4, depth=2, together=2))
    assert min(seen) > spark.sparkContext.defaultParallelism
