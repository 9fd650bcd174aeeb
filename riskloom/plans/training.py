"""Preprocessing, classifier training, cross-validation, scoring and persistence.

The model is one Spark ML ``PipelineModel``: numeric scaling fitted on the
training rows, a string indexer for the categorical inputs and class-weighted
boosted trees.  Saving the pipeline keeps preprocessing and classifier together,
and cross-validation refits the preprocessing inside every fold.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import DEFAULT_THRESHOLD, flag_at_threshold
from riskloom.operators import boosting
from riskloom.operators.folds import stratified_folds
from riskloom.plans import features
from riskloom.schema import CATEGORICAL_INPUTS, LABEL, NUMERIC_INPUTS
from riskloom.session import work_root
from riskloom.sources.history import with_split

WEIGHT = "class_weight"
SCALED = [f"z_{c}" for c in NUMERIC_INPUTS]
INDEXED = [f"{c}_index" for c in CATEGORICAL_INPUTS]
TREE_INPUTS = SCALED + INDEXED
PROBABILITY = "model_probability"
TS = "trans_date_trans_time"
CONTENT = [*TREE_INPUTS, LABEL, WEIGHT]


@dataclass(frozen=True)
class BoostingParams:
    """Boosted-tree settings; the defaults are the production model's."""

    trees: int = 200
    depth: int = 12
    learning_rate: float = 0.2
    row_sample: float = 0.8
    positive_weight: float = 10.0
    seed: int = 42
    # Penalties on leaf values, and the least weight of a leaf.
    l1: float = 1.0
    l2: float = 10.0
    least_weight: float = 1.0
    # Rows that one tree learns from; of more, each tree gets a weighted sample of its own.
    most_rows: int = 500_000
    # Trees grown at the same time, each by a task of its own.
    together: int = 8


PRODUCTION = BoostingParams()


# --- numeric scaling ---------------------------------------------------------

def scaler_statistics(df: DataFrame, cols: list[str] = NUMERIC_INPUTS) -> DataFrame:
    """One row per input: position, feature, n, mean and scale of the non-null values.

    ``scale`` is the population deviation, or 1 when it is 0 or undefined; the
    mean is 0 when there are no values.
    """
    aggs = []
    for c in cols:
        x = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
        aggs += [F.count(x).alias(f"n_{c}"), F.avg(x).alias(f"m_{c}"),
                 F.stddev_pop(x).alias(f"s_{c}")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"),
                     F.col(f"n_{c}").alias("n"),
                     F.coalesce(F.col(f"m_{c}"), F.lit(0.0)).alias("mean"),
                     F.when(F.col(f"s_{c}").isNull() | (F.col(f"s_{c}") == 0), F.lit(1.0))
                     .otherwise(F.col(f"s_{c}")).alias("scale"))
            for i, c in enumerate(cols)]
    return one.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def _standardized(c: str, mean: float, scale: float) -> F.Column:
    x = F.col(c).cast("double")
    filled = F.when(x.isNull() | F.isnan(x), F.lit(mean)).otherwise(x)
    return (filled - F.lit(mean)) / F.lit(scale)


class NumericScaler(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable,
                    DefaultParamsWritable):
    """Centres and scales numeric columns with the population deviation; missing -> 0."""

    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(inputCols=inputCols or NUMERIC_INPUTS, outputCols=outputCols or SCALED)

    def _fit(self, dataset: DataFrame) -> "NumericScalerModel":
        # Ten pairs of numbers reach the driver.
        stats = scaler_statistics(dataset, self.getInputCols()).orderBy("position").collect()
        return NumericScalerModel(self.getInputCols(), self.getOutputCols(),
                                  [float(r["mean"]) for r in stats],
                                  [float(r["scale"]) for r in stats])


class NumericScalerModel(Model, HasInputCols, HasOutputCols, DefaultParamsReadable,
                         DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "training means", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "training scales", TypeConverters.toListFloat)

    def __init__(self, inputCols=None, outputCols=None, means=None, scales=None):
        super().__init__()
        self._set(inputCols=inputCols or NUMERIC_INPUTS, outputCols=outputCols or SCALED,
                  means=means or [], scales=scales or [])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        m, s = self.getOrDefault(self.means), self.getOrDefault(self.scales)
        return dataset.withColumns({
            out: _standardized(c, m[i], s[i])
            for i, (c, out) in enumerate(zip(self.getInputCols(), self.getOutputCols()))})


# --- classifier --------------------------------------------------------------

class TreeBooster(Estimator):
    """Fits boosted trees to scaled numbers and category indexes, several tasks at a time.

    In each round, ``together`` tasks grow one tree each, on samples of their own, on top
    of the scores that all earlier trees give.  Their mean moves the scores as far as the
    same number of trees would that followed each other.  A round is one job: the last
    round's trees raise the stored scores, rows are drawn and sent to their trees, and
    only fitted trees reach the driver.  So each row meets each tree once.

    A category's splits are those of its one-hot column.  Beyond ``most_rows`` rows
    both classes are sampled by a hash of their content, up to half of the bound each
    if they are that large, and weigh accordingly more.
    """

    def __init__(self, params: BoostingParams):
        super().__init__()
        self.settings = params

    def _share(self, frauds: int, others: int) -> Column:
        """Share of a row's class that one tree learns from, before row sampling."""
        half = self.settings.most_rows / 2
        room = max(half, self.settings.most_rows - min(frauds, others))
        return F.when(F.col(LABEL) == 1, F.lit(min(1.0, room / max(frauds, 1)))).otherwise(
            F.lit(min(1.0, room / max(others, 1))))

    def _fit(self, dataset: DataFrame) -> "TreeBoosterModel":
        rows = _with_place(dataset.select(*[F.col(c).cast("double") for c in CONTENT])).persist()
        kept = [rows]
        work_root(dataset.sparkSession)  # the checkpoint folder
        try:
            frauds, others, weight, total = rows.agg(
                F.count_if(F.col(LABEL) == 1), F.count_if(F.col(LABEL) != 1),
                F.sum(F.col(LABEL) * F.col(WEIGHT)), F.sum(WEIGHT)).first()
            share = ((weight or 0) + 0.5) / ((total or 0) + 1)
            trees = boosting.Trees.none(math.log(share / (1 - share)))
            # Scores build on those of the round before; a checkpoint keeps their plans from growing with each round.
            scored = rows.withColumn("score", F.lit(trees.base)).checkpoint()
            for first in range(0, self.settings.trees, self.settings.together):
                numbers = range(first, min(first + self.settings.together, self.settings.trees))
                grown = self._grow(scored.withColumn("share", self._share(frauds, others)), trees, numbers)
                step = 1 - (1 - self.settings.learning_rate) ** len(numbers)
                trees = trees.and_mean_of(grown, step)
                # That job has read all rows and so stored their scores; older ones are not needed again.
                while len(kept) > 1:
                    kept.pop(0).unpersist()
                scored = _with_raised_score(scored, boosting.Trees.none(0.0).and_mean_of(grown, step)).persist()
                kept.append(scored)
            return TreeBoosterModel(json.dumps(trees.to_lists()))
        finally:
            for frame in kept:
                frame.unpersist()

    def _grow(self, rows: DataFrame, known: boosting.Trees, numbers: range) -> list[boosting.Trees]:
        """Grow the trees with these numbers on top of the known ones, each in its own task.

        ``rows`` may hold the ``score`` that the known trees give, and their ``place``;
        otherwise these are worked out.
        """
        if "score" not in rows.columns:
            rows = _with_raised_score(rows.withColumn("score", F.lit(0.0)), known)
        if "place" not in rows.columns:
            rows = _with_place(rows)
        settings = self.settings

        def drawn(tree: int) -> Column:
            draw = F.pmod(F.xxhash64(F.lit(tree), F.lit(settings.seed), "content"), F.lit(1 << 30)) / float(1 << 30)
            return draw < F.col("share") * settings.row_sample

        def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            parts = [batch for batch in batches if len(batch)]
            if parts:
                # A fixed order, so that sums and with them the trees don't depend on arrival.
                data = pd.concat(parts)
                data = data.iloc[np.argsort(data["place"].to_numpy())]
                tree = boosting.fit(
                    data[TREE_INPUTS].to_numpy(), data[LABEL].to_numpy(), data[WEIGHT].to_numpy(),
                    [c in INDEXED for c in TREE_INPUTS], trees=1, depth=settings.depth, rate=1.0, l1=settings.l1,
                    l2=settings.l2, least_weight=settings.least_weight, scores=data["score"].to_numpy())
                yield pd.DataFrame({"tree": data["tree"].iloc[:1], "nodes": [json.dumps(tree.to_lists())]})

        # Plain expressions over one short array: Spark compiles these, unlike a function that it calls for each tree.
        trees = F.array(*[F.when(drawn(n), F.lit(n)) for n in numbers])
        dealt = (rows.withColumn("content", F.array(*CONTENT))
                 .withColumns({WEIGHT: F.col(WEIGHT) / F.col("share"), "tree": F.explode(trees)}).drop("share", "content")
                 .where(F.col("tree").isNotNull()).repartitionById(len(numbers), F.col("tree") - numbers[0]))
        grown = sorted(dealt.mapInPandas(fit, "tree int, nodes string").collect())
        return [boosting.Trees.from_lists(json.loads(nodes)) for _, nodes in grown]


def _with_place(rows: DataFrame) -> DataFrame:
    """Number the rows in the order of their content, so that sorting some of them takes one column.

    They are spread over all cores, however few bytes they have: each is scored and drawn many times.
    """
    parts = 2 * rows.sparkSession.sparkContext.defaultParallelism
    return (rows.repartitionByRange(parts, *CONTENT).sortWithinPartitions(*CONTENT)
            .withColumn("place", F.monotonically_increasing_id()))


def _with_raised_score(rows: DataFrame, trees: boosting.Trees) -> DataFrame:
    """Add what these trees say to each row's score."""
    @F.pandas_udf("double")
    def raised(score: pd.Series, *inputs: pd.Series) -> pd.Series:
        return score + trees.scores(np.column_stack(inputs))

    return rows.withColumn("score", raised("score", *TREE_INPUTS))


class TreeBoosterModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the probability of fraud."""

    trees = Param(Params._dummy(), "trees", "fitted trees as JSON", TypeConverters.toString)

    def __init__(self, trees: str = ""):
        super().__init__()
        self._set(trees=trees)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = boosting.Trees.from_lists(json.loads(self.getOrDefault(self.trees)))

        @F.pandas_udf("double")
        def probability(*inputs: pd.Series) -> pd.Series:
            return pd.Series(trees.probability(np.column_stack(inputs)))

        return dataset.withColumn(PROBABILITY, probability(*[F.col(c).cast("double") for c in TREE_INPUTS]))


def build_pipeline(params: BoostingParams = PRODUCTION) -> Pipeline:
    """Preprocessing and classifier as one estimator."""
    # Unseen and null values get an index of their own, which no tree has met.
    indexer = StringIndexer(inputCols=CATEGORICAL_INPUTS, outputCols=INDEXED,
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    return Pipeline(stages=[NumericScaler(), indexer, TreeBooster(params)])


def with_class_weight(df: DataFrame, positive_weight: float) -> DataFrame:
    return df.withColumn(WEIGHT, F.when(F.col(LABEL) == 1, F.lit(float(positive_weight)))
                         .otherwise(F.lit(1.0)))


def _training_rows(inputs: DataFrame, positive_weight: float) -> DataFrame:
    return with_class_weight(inputs.where(F.col(LABEL).isNotNull()), positive_weight) \
        .withColumn(LABEL, F.col(LABEL).cast("double"))


@dataclass
class SearchResult:
    model: PipelineModel
    grid: list[BoostingParams]
    mean_recall: list[float]
    best: int


def _recall(model: PipelineModel, rows: DataFrame) -> float:
    """Recall of class 1 at the classifier's own 0.5 cut-off; 0 when there are no frauds."""
    out = model.transform(rows).agg(
        F.count_if((F.col(LABEL) == 1) & (F.col(PROBABILITY) >= 0.5)).alias("tp"),
        F.count_if(F.col(LABEL) == 1).alias("pos")).first()
    return out["tp"] / out["pos"] if out["pos"] else 0.0


def grid_search(train: DataFrame, grid: list[BoostingParams], k: int = 3, seed: int = 42,
                parallelism: int = 4) -> SearchResult:
    """Cross-validate each grid point on stratified folds by recall of class 1.

    Every fold refits scaling, encoding and trees on the other folds.  The
    fold fits run concurrently (each one is itself a distributed job); with a
    single grid point the final fit on all training rows runs alongside them,
    otherwise the best point (ties to the first) is refitted afterwards.
    """
    folded = stratified_folds(train.where(F.col(LABEL).isNotNull()), LABEL, k, seed)
    rows = folded.withColumn(LABEL, F.col(LABEL).cast("double")).persist()

    def fit(point: int, data: DataFrame) -> PipelineModel:
        return build_pipeline(grid[point]).fit(with_class_weight(data, grid[point].positive_weight))

    def fold_recall(point: int, fold: int) -> float:
        model = fit(point, rows.where(F.col("fold") != fold))
        return _recall(model, rows.where(F.col("fold") == fold))

    def refit(point: int) -> PipelineModel:
        return fit(point, rows)

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            early = pool.submit(refit, 0) if len(grid) == 1 else None
            futures = {(p, f): pool.submit(fold_recall, p, f)
                       for p in range(len(grid)) for f in range(k)}
            recalls = [sum(futures[(p, f)].result() for f in range(k)) / k
                       for p in range(len(grid))]
            best = max(range(len(recalls)), key=lambda i: (recalls[i], -i))
            model = early.result() if early is not None else refit(best)
    finally:
        rows.unpersist()
    return SearchResult(model, grid, recalls, best)


def fit_model(train: DataFrame, params: BoostingParams = PRODUCTION) -> PipelineModel:
    """Fit preprocessing and classifier on all training rows."""
    return build_pipeline(params).fit(_training_rows(train, params.positive_weight))


def backtest(history: DataFrame, cuts: list[str], params: BoostingParams = PRODUCTION) -> DataFrame:
    """Fit on all rows before each cut and test on every later month.

    ``history`` holds valid, typed rows.  Each cut divides the splits anew, so card
    history, scaling and vocabulary never look across it.  A cut whose training rows
    lack frauds or others gives no rows.  The fits run side by side.
    """
    def one(cut: str) -> DataFrame | None:
        inputs = features.build_model_inputs(with_split(history, cut), keep=[TS]).persist()
        try:
            train = inputs.where("split = 'train'")
            if len(train.where(F.col(LABEL).isin(0, 1)).select(LABEL).distinct().collect()) < 2:
                return None
            scored = score(inputs.where("split = 'test'"), fit_model(train, params))
            fraud, flagged = F.col(LABEL) == 1, F.col("fraud_prediction") == 1
            months = (scored.groupBy(F.trunc(F.col(TS).cast("date"), "month").alias("test_month"))
                      .agg(F.count(F.lit(1)).alias("rows"), F.count_if(fraud).alias("frauds"),
                           F.count_if(flagged).alias("flagged"), F.count_if(fraud & flagged).alias("true_positives")))
            return months.select(F.lit(cut).cast("timestamp_ntz").cast("date").alias("train_before"), "*").checkpoint()
        finally:
            inputs.unpersist()

    work_root(history.sparkSession)
    with ThreadPoolExecutor(max_workers=len(cuts)) as pool:
        found = [months for months in pool.map(one, cuts) if months is not None]
    counts = reduce(DataFrame.unionByName, found) if found else history.sparkSession.createDataFrame(
        [], "train_before date, test_month date, rows long, frauds long, flagged long, true_positives long")

    def share(whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col("true_positives") / F.col(whole)).otherwise(0.0)

    return counts.withColumns({"precision": share("flagged"), "recall": share("frauds")})


def score(df: DataFrame, model: PipelineModel, threshold: float = DEFAULT_THRESHOLD,
          keep: list[str] | None = None) -> DataFrame:
    """Add ``fraud_probability`` and ``fraud_prediction`` (probability >= threshold)."""
    out = model.transform(df)
    cols = keep if keep is not None else df.columns
    return out.select(*cols, F.col(PROBABILITY).alias("fraud_probability")).withColumn(
        "fraud_prediction", flag_at_threshold("fraud_probability", threshold))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved model; raises when it cannot be loaded, so callers stop early."""
    return PipelineModel.load(path)


# --- encodings as tables -----------------------------------------------------

def category_vocabulary(train: DataFrame) -> DataFrame:
    """Per categorical input: its distinct training values in code-point order, with counts."""
    stacked = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CATEGORICAL_INPUTS
    ])).alias("s")).select("s.*").where(F.col("value").isNotNull())
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("train_rows"))
    # One partition per input column, each holding that column's vocabulary.
    w = Window.partitionBy("column").orderBy(F.col("value").cast("binary"))
    return counts.select("column", "value", (F.row_number().over(w) - 1).cast("int")
                         .alias("position"), "train_rows")


def one_hot_positions(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per row and categorical input: the value's slot in the vocabulary, or null."""
    stacked = rows.select("idx", "split", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CATEGORICAL_INPUTS
    ])).alias("s")).select("idx", "split", "s.*")
    vocab = vocabulary.select("column", "value", F.col("position").alias("slot"))
    return stacked.join(vocab, ["column", "value"], "left").select(
        "idx", "split", "column", "value", "slot")


def standardized_inputs(rows: DataFrame, stats: list) -> DataFrame:
    """Per row and numeric input: z against the training statistics."""
    return rows.select("idx", "split", F.explode(F.array(*[
        F.struct(F.lit(r["feature"]).alias("feature"),
                 _standardized(r["feature"], float(r["mean"]), float(r["scale"])).alias("z"))
        for r in stats])).alias("s")).select("idx", "split", "s.*")


def assembled_entries(rows: DataFrame, stats: list, vocabulary: DataFrame) -> DataFrame:
    """Non-zero entries of each row's model vector: (idx, split, position, value, size).

    Positions 0-9 hold the scaled numeric inputs; the one-hot blocks of the
    categorical inputs follow in input order, each as long as its vocabulary.
    """
    sizes = {r["column"]: r["n"] for r in
             vocabulary.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    starts, at = {}, len(stats)
    for c in CATEGORICAL_INPUTS:
        starts[c] = at
        at += int(sizes.get(c, 0))
    size = at
    numeric = (standardized_inputs(rows, stats)
               .join(F.broadcast(rows.sparkSession.createDataFrame(
                   [(r["feature"], int(r["position"])) for r in stats],
                   "feature string, position int")), "feature")
               .where(F.col("z") != 0)
               .select("idx", "split", "position", F.col("z").alias("value")))
    start_col = F.create_map(*[x for c in CATEGORICAL_INPUTS
                               for x in (F.lit(c), F.lit(starts[c]))])
    onehot = (one_hot_positions(rows, vocabulary).where(F.col("slot").isNotNull())
              .select("idx", "split", (start_col[F.col("column")] + F.col("slot")).cast("int")
                      .alias("position"), F.lit(1.0).alias("value")))
    return numeric.unionByName(onehot).withColumn("size", F.lit(size).cast("int"))
