"""What a model's scores rest on, and what a new model would change."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.plans import features, training
from riskloom.schema import CATEGORICAL_INPUTS, NUMERIC_INPUTS

INPUTS = NUMERIC_INPUTS + CATEGORICAL_INPUTS


def usual_values(train: DataFrame) -> dict[str, float | str | None]:
    """Per model input the mean of its training values, or the most frequent one if it is a category.

    Ties go to the first in code point order; a category without values has none.
    """
    means = {r["feature"]: float(r["mean"]) for r in training.scaler_statistics(train).collect()}
    top = F.max_by("value", F.struct("train_rows", -F.col("position")))
    modes = training.category_vocabulary(train).groupBy("column").agg(top.alias("value")).collect()
    return dict.fromkeys(CATEGORICAL_INPUTS) | means | {r["column"]: r["value"] for r in modes}


def explain_flags(rows: DataFrame, usual: dict[str, float | str | None], model: PipelineModel) -> DataFrame:
    """How much each input raised the score of every flagged row.

    ``drop`` is the score minus the one that the row gets with only that input at its
    usual value, ``rank`` its place among the row's inputs.  ``rows`` holds model inputs;
    of rows equal in ``idx``, the one with the shortest card history counts.
    """
    plain = rows.select("idx", *[F.col(c).cast("double") for c in NUMERIC_INPUTS], *CATEGORICAL_INPUTS)
    once = (training.score(plain, model).groupBy("idx")
            .agg(F.min_by(F.struct(*INPUTS, "fraud_probability", "fraud_prediction"), "tx_count_user").alias("r"))
            .select("idx", "r.*").where("fraud_prediction = 1").drop("fraud_prediction"))
    kinds = {c: "double" for c in NUMERIC_INPUTS} | {c: "string" for c in CATEGORICAL_INPUTS}
    changed = F.array(*[F.struct(F.lit(one).alias("input"), *[
        (F.lit(usual[c]).cast(kinds[c]) if c == one else F.col(c)).alias(c) for c in INPUTS]) for one in INPUTS])
    variants = once.select("idx", F.col("fraud_probability").alias("p"), F.inline(changed))
    drops = training.score(variants, model).select(
        "idx", "input", F.col("p").alias("fraud_probability"), (F.col("p") - F.col("fraud_probability")).alias("drop"))
    order = Window.partitionBy("idx").orderBy(F.col("drop").desc(), "input")
    return drops.withColumn("rank", F.row_number().over(order))


def rescore(stored: DataFrame, model: PipelineModel) -> DataFrame:
    """Stored scores and flags of transactions beside those that ``model`` gives them.

    ``stored`` holds each scored transaction once; card history spans all of it.  The
    table's stand-ins for missing values, a position of 0 and 0 and a birth date of
    1900-01-01, count as missing again.
    """
    nowhere = (F.col("lat") == 0) & (F.col("long") == 0)
    known = stored.select("trans_num", "idx", features.TS, "cc_num", "amt", "city_pop", "merch_lat", "merch_long",
                          *CATEGORICAL_INPUTS, F.lit("stored").alias("split"),
                          *[F.when(~nowhere, F.col(c)).alias(c) for c in ("lat", "long")],
                          F.nullif("dob", F.lit("1900-01-01").cast("date")).alias("dob"),
                          F.col("fraud_probability").alias("stored_probability"),
                          F.col("fraud_prediction").alias("stored_prediction"))
    return training.score(features.with_model_inputs(known), model).select(
        "trans_num", "stored_probability", "stored_prediction", F.col("fraud_probability").alias("new_probability"),
        F.col("fraud_prediction").alias("new_prediction"))


def flag_changes(rescored: DataFrame) -> DataFrame:
    """One row: transactions, flags that the new model adds, and flags that it removes."""
    old, new = F.coalesce(F.col("stored_prediction") == 1, F.lit(False)), F.col("new_prediction") == 1
    return rescored.agg(F.count(F.lit(1)).alias("transactions"), F.count_if(new & ~old).alias("added"),
                        F.count_if(old & ~new).alias("removed"))
