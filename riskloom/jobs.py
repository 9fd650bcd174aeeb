"""Runnable jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls.  Each reads the whole input
tables from ``data_dir`` (``<data_dir>/<table>.parquet``) and returns the
result as a DataFrame; jobs that maintain tables or models also write them
below the session's shared work folder (see :func:`riskloom.session.work_root`).
"""

from __future__ import annotations

import logging
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.folds import stratified_folds as _folds
from riskloom.plans import dashboard, features, investigation, metrics, model_review, training
from riskloom.schema import LABEL
from riskloom.session import exists, output_path, settings, table, work_path
from riskloom.sources import history, messages, predictions, repair
from riskloom.streaming import card_state, live, refresh, scoring, sinks
from riskloom.streaming import sources as stream_sources

LOG = logging.getLogger(__name__)

# The dashboard review window of the reported panels: one week of inserts,
# both ends included, and the time the panels are stamped with.
REVIEW_START = "2025-09-01 00:00:00"
REVIEW_END = "2025-09-08 00:00:00"
REVIEW_NOW = "2025-09-08 00:00:00"


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "txn_predictions")


# --- dashboard panels -------------------------------------------------------

def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per amount band inserted in the review window."""
    return dashboard.amount_histogram(_predictions(spark, data_dir), REVIEW_START, REVIEW_END)


def transactions_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per 30-second bucket of insert time in the review window."""
    return dashboard.transactions_over_time(_predictions(spark, data_dir), REVIEW_START, REVIEW_END)


def total_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions inserted in the review window, stamped with the query time."""
    return dashboard.total_transactions(_predictions(spark, data_dir), REVIEW_START, REVIEW_END,
                                        REVIEW_NOW)


def flagged_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged transactions per amount band in the review window."""
    return dashboard.flagged_amount_histogram(_predictions(spark, data_dir), REVIEW_START,
                                              REVIEW_END)


def flagged_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged transactions per 30-second bucket in the review window."""
    return dashboard.flagged_over_time(_predictions(spark, data_dir), REVIEW_START, REVIEW_END)


def flagged_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged transactions in the review window."""
    return dashboard.flagged_count(_predictions(spark, data_dir), REVIEW_START, REVIEW_END)


def flagged_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flagged transaction in the review window with all stored columns."""
    return dashboard.flagged_locations(_predictions(spark, data_dir), REVIEW_START, REVIEW_END)


def flagged_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged transactions in the review window, oldest insert first."""
    return dashboard.flagged_details(_predictions(spark, data_dir), REVIEW_START, REVIEW_END)


def flagged_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged transactions per event-time hour over the whole table."""
    return dashboard.flagged_per_hour(_predictions(spark, data_dir))


def all_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All and flagged transactions over the whole table."""
    return dashboard.all_time_counts(_predictions(spark, data_dir))


def flagged_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged transactions in the review window per half-degree cell."""
    return dashboard.flagged_density(_predictions(spark, data_dir), REVIEW_START, REVIEW_END)


def flagged_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, flagged rows, flagged share and flagged amount per category in the review window."""
    return dashboard.flagged_share_by_category(_predictions(spark, data_dir), REVIEW_START,
                                               REVIEW_END)


# --- model quality on stored scores ------------------------------------------

def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "model_scores")


def _test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir).where("split = 'test'")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows by true label and flag at 0.3, all four cells."""
    return metrics.confusion_matrix(_test_scores(spark, data_dir))


def confusion_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells as percentages of their true-label row."""
    return metrics.confusion_percent(_test_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 on the test split at 0.3."""
    return metrics.classification_report(_test_scores(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall on the test split for every distinct score as threshold."""
    return metrics.precision_recall_curve(_test_scores(spark, data_dir))


def approx_score_quantile_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at approximate score percentiles 1..99 of the test split."""
    return metrics.approx_score_quantile_curve(_test_scores(spark, data_dir))


def score_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly quantiles of stored scores and the weekly flag rate."""
    return metrics.score_drift_by_week(_predictions(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probabilities at face value for the scores of the test split."""
    return metrics.calibrate_scores(table(spark, data_dir, "model_scores").where("split = 'test'"))


def compare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train against test quality at 0.3, per class."""
    return metrics.compare_splits(_scores(spark, data_dir))


def choose_threshold_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest test threshold that still reaches recall 0.9."""
    return metrics.choose_threshold_for_recall(_test_scores(spark, data_dir), 0.9)


def metrics_at_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per split at thresholds 0.05 to 0.95."""
    return metrics.metrics_at_threshold_grid(_scores(spark, data_dir))


# --- labelled history and features -------------------------------------------

def _raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "txn_history")


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid labelled rows, typed, with their split."""
    return history.with_split(history.load_labelled_history(_raw_history(spark, data_dir)))


def _quarantine_history(spark: SparkSession, data_dir: str) -> str:
    """Store the rows that fail validation as their own table; returns its folder."""
    path = output_path(spark, "tables", "history_quarantine", data_dir)
    history.write_quarantine(_raw_history(spark, data_dir), path)
    return path


def load_labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid labelled rows with typed time columns; invalid rows go to the quarantine table."""
    _quarantine_history(spark, data_dir)
    return history.load_labelled_history(_raw_history(spark, data_dir))


def history_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows that fail validation, with the reason, stored as their own table."""
    return spark.read.parquet(_quarantine_history(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-of-day, weekday and age features of valid labelled rows."""
    return features.calendar_features(_history(spark, data_dir))


def distance_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cardholder-to-merchant distance and log features of valid labelled rows."""
    return features.distance_log_features(_history(spark, data_dir))


def card_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-card prior count and rolling mean amount over each split's whole history."""
    return features.card_history_features(_history(spark, data_dir))


def batch_card_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-card features restarting in every 3,000-row serving batch."""
    return features.batch_card_history_features(_history(spark, data_dir))


def build_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen model inputs and the label of every valid row, per split."""
    return features.build_model_inputs(_history(spark, data_dir))


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far batch-scoped card history departs from whole-split history."""
    return features.training_serving_skew(_history(spark, data_dir))


def numeric_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten numeric inputs compared between the splits."""
    return features.numeric_input_drift(features.build_model_inputs(_history(spark, data_dir)))


def unseen_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split categorical values that training never saw."""
    return features.unseen_category_values(_history(spark, data_dir))


def fraud_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards with two or more labelled frauds in one event-time hour, per split."""
    return features.fraud_bursts(_history(spark, data_dir))


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants where unusually many cards had shopped before their first fraud."""
    return investigation.common_purchase_points(_history(spark, data_dir))


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's alerts grouped into cases of one day, with what went unflagged meanwhile."""
    return investigation.alert_cases(predictions.first_inserts(_predictions(spark, data_dir)))


def prior_fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud record of each transaction's merchant and card before its day."""
    return features.prior_fraud_features(history.load_labelled_history(_raw_history(spark, data_dir)))


def class_balance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frauds and non-frauds per split."""
    return features.class_balance_by_split(_history(spark, data_dir))


# --- transaction messages ----------------------------------------------------

# Name of the transaction topic.
TOPIC = "card-txns"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "txn_messages")


def parse_transaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good topic messages with their typed transaction fields."""
    return messages.good_messages(_messages(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad topic messages with the reason, stored as their own table."""
    path = output_path(spark, "tables", "message_quarantine", data_dir)
    messages.quarantine_messages(_messages(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def repair_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined messages with one sure correction, mended and moved out of the quarantine table."""
    quarantine_bad_messages(spark, data_dir)
    repaired = output_path(spark, "tables", "message_repaired", data_dir)
    repair.repair_quarantine(spark, output_path(spark, "tables", "message_quarantine", data_dir), repaired)
    return spark.read.parquet(repaired)


def late_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good messages per band of lateness behind their event time."""
    return messages.late_message_counts(messages.good_messages(_messages(spark, data_dir)))


def stream_intake_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, good and bad, offsets and redeliveries."""
    return messages.stream_intake_summary(_messages(spark, data_dir))


def publish_history_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows as topic messages, written as message files (no broker here)."""
    out = messages.to_messages(_raw_history(spark, data_dir))
    path = output_path(spark, "topics", TOPIC, data_dir)
    messages.publish_messages(out, TOPIC, path=path)
    return spark.read.parquet(path).select(F.col("key").cast("string"),
                                           F.col("value").cast("string"))


# --- the stored predictions table ---------------------------------------------

def write_predictions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the scored rows partitioned by event month and read the folder back."""
    path = output_path(spark, "tables", "predictions_by_month", data_dir)
    predictions.write_by_month(_predictions(spark, data_dir), path, replace_all=True)
    return predictions.read_table(spark, path)


def dedupe_prediction_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the scored rows, then replace the stored table by its first inserts."""
    path = output_path(spark, "tables", "predictions_deduplicated", data_dir)
    predictions.write_by_month(_predictions(spark, data_dir), path, replace_all=True)
    predictions.dedupe_in_place(spark, path)
    return predictions.read_table(spark, path).drop(predictions.PARTITION)


def restart_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions stored more than once."""
    return predictions.restart_duplicate_audit(_predictions(spark, data_dir))


def flag_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose flag disagrees with the 0.3 rule."""
    return predictions.flag_consistency_audit(_predictions(spark, data_dir))


# --- preprocessing and the classifier ----------------------------------------

def _inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_model_inputs(_history(spark, data_dir))


def _train_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).where("split = 'train'")


def fit_standard_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and scale of each numeric input over the training split."""
    return training.scaler_statistics(_train_inputs(spark, data_dir))


def standardize_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric inputs of both splits scaled with the training statistics."""
    stats = training.scaler_statistics(_train_inputs(spark, data_dir)).collect()
    return training.standardized_inputs(_inputs(spark, data_dir), stats)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot vocabulary of the categorical inputs, fitted on training rows."""
    return training.category_vocabulary(_train_inputs(spark, data_dir))


def one_hot_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary slot of every categorical input of both splits."""
    vocab = training.category_vocabulary(_train_inputs(spark, data_dir))
    return training.one_hot_positions(_inputs(spark, data_dir), vocab)


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero entries of every row's model vector."""
    train = _train_inputs(spark, data_dir)
    stats = training.scaler_statistics(train).collect()
    vocab = training.category_vocabulary(train)
    return training.assembled_entries(_inputs(spark, data_dir), stats, vocab)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three class-balanced cross-validation folds of the training rows (seed 42)."""
    return _folds(_train_inputs(spark, data_dir), LABEL, 3, 42).select("idx", LABEL, "fold")


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the training job saves the model trained on ``data_dir``'s history."""
    return output_path(spark, "models", "fraud_model", data_dir)


def _save_report(spark: SparkSession, path: str, result, scored_test: DataFrame) -> None:
    best = result.grid[result.best]
    report = spark.createDataFrame(
        [(i, float(r), int(i == result.best), p.trees, p.depth, p.learning_rate, p.row_sample,
          p.positive_weight, p.l1, p.l2) for i, (p, r) in
         enumerate(zip(result.grid, result.mean_recall))],
        "point int, mean_recall double, is_best int, trees int, depth int, learning_rate double, "
        "row_sample double, positive_weight double, l1 double, l2 double")
    report.write.mode("overwrite").parquet(f"{path}_report/search")
    metrics.classification_report(scored_test).write.mode("overwrite").parquet(
        f"{path}_report/classification")
    metrics.confusion_matrix(scored_test).write.mode("overwrite").parquet(
        f"{path}_report/confusion")
    LOG.info("best parameters: %s; cross-validated recall %.4f", best,
             result.mean_recall[result.best])


def _train_and_save(spark: SparkSession, data_dir: str):
    _quarantine_history(spark, data_dir)
    inputs = _inputs(spark, data_dir)
    result = training.grid_search(inputs.where("split = 'train'"), [training.PRODUCTION])
    path = model_path(spark, data_dir)
    training.save_model(result.model, path)
    scored = training.score(inputs.where("split = 'test'"), result.model)
    _save_report(spark, path, result, scored)
    return result


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate, fit, save and evaluate the classifier; test-split scores."""
    _train_and_save(spark, data_dir)
    model = training.load_model(model_path(spark, data_dir))
    test = _inputs(spark, data_dir).where("split = 'test'")
    return training.score(test, model).select("idx", LABEL, "fraud_probability",
                                               "fraud_prediction")


def grid_search_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated recall per grid point; the best is refitted and saved."""
    _train_and_save(spark, data_dir)
    return spark.read.parquet(f"{model_path(spark, data_dir)}_report/search").select(
        "point", "mean_recall", "is_best")


# Month starts at which a model could have been trained anew.
BACKTEST_CUTS = ["2025-03-01 00:00:00", "2025-04-01 00:00:00", "2025-05-01 00:00:00"]


def backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model trained at each month start does in every later month."""
    return training.backtest(history.load_labelled_history(_raw_history(spark, data_dir)), BACKTEST_CUTS)


def _saved_model(spark: SparkSession, data_dir: str):
    """The saved model; if none was saved yet, one is fitted and saved first.

    A model that is there but cannot be loaded raises.
    """
    path = model_path(spark, data_dir)
    if not exists(spark, path):
        training.save_model(training.fit_model(_train_inputs(spark, data_dir)), path)
    return training.load_model(path)


def score_history_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every valid labelled row from the saved model."""
    model = _saved_model(spark, data_dir)
    return training.score(_inputs(spark, data_dir), model).select(
        "idx", "split", LABEL, "fraud_probability", "fraud_prediction")


def explain_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each model input raised the score of every flagged test row."""
    inputs = _inputs(spark, data_dir)
    usual = model_review.usual_values(inputs.where("split = 'train'"))
    return model_review.explain_flags(inputs.where("split = 'test'"), usual, _saved_model(spark, data_dir))


def rescore_stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transactions with the scores of the newly trained model; the stored table stays as it is.

    How many flags the new model adds and removes is logged and stored beside the result.
    """
    path = output_path(spark, "tables", "predictions_rescored", data_dir)
    stored = predictions.first_inserts(_predictions(spark, data_dir))
    model_review.rescore(stored, _saved_model(spark, data_dir)).write.mode("overwrite").parquet(f"{path}/scores")
    scores = spark.read.parquet(f"{path}/scores")
    changes = model_review.flag_changes(scores)
    changes.write.mode("overwrite").parquet(f"{path}/changes")
    LOG.info("the new model changes flags: %s", changes.first().asDict())
    return scores


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model, load it back, and score the test split with both."""
    fitted = training.fit_model(_train_inputs(spark, data_dir))
    path = output_path(spark, "models", "fraud_model_copy", data_dir)
    training.save_model(fitted, path)
    test = _inputs(spark, data_dir).where("split = 'test'")
    first = (training.score(test, fitted).withColumnRenamed("fraud_probability", "p_saved")
             .drop("fraud_prediction"))
    both = training.score(first, training.load_model(path))
    return both.select("idx", "p_saved", F.col("fraud_probability").alias("p_loaded"))


# --- streaming jobs -----------------------------------------------------------

def _run_folder(spark: SparkSession, name: str, data_dir: str) -> str:
    """A fresh folder for one run of a stream (topic replay, checkpoint, sinks)."""
    return f"{output_path(spark, 'streams', name, data_dir)}/run-{uuid.uuid4().hex[:12]}"


def _replayed_topic(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """The message table replayed as a file topic, one file per trigger."""
    stream_sources.stage_file_topic(_messages(spark, data_dir), f"{run}/topic")
    return stream_sources.read_file_topic(spark, f"{run}/topic")


# Jobs other than the scorer take no per-trigger cap.  A backlog reaches them in
# about so many micro-batches, whatever its size; a small one in fewer.
_UNCAPPED_ROWS_PER_FILE = 12_000
_BACKLOG_BATCHES = 16
# A card's state takes several calls in each micro-batch that the card occurs in, so fewer are better there.
_CARD_BACKLOG_BATCHES = 4


def _good_stream(spark: SparkSession, data_dir: str, run: str, batches: int = _BACKLOG_BATCHES) -> DataFrame:
    files = stream_sources.stage_file_topic(_messages(spark, data_dir), f"{run}/topic", _UNCAPPED_ROWS_PER_FILE)
    together = max(1, math.ceil(files / batches))
    return messages.good_messages(stream_sources.read_file_topic(spark, f"{run}/topic", together))


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _score_topic(spark: SparkSession, data_dir: str, run: str, source: DataFrame) -> scoring.ScoringPaths:
    path = model_path(spark, data_dir)
    _saved_model(spark, data_dir)
    paths = scoring.ScoringPaths(predictions=f"{run}/predictions", quarantine=f"{run}/quarantine",
                                 batch_log=f"{run}/batch_log", checkpoint=f"{run}/checkpoint")
    table_name = f"fraud_predictions_{run.rsplit('-', 1)[-1]}"
    _run_to_end(scoring.start_scoring(spark, source, path, paths, available_now=True,
                                      table_name=table_name))
    return paths


def score_live_topic(spark: SparkSession, servers: str, topic: str, model: str, folder: str):
    """Start the scorer on a Kafka topic: every 10 seconds, at most 3,000 messages.

    ``model`` is the folder that the training job saved to; tables and progress go
    below ``folder``, from where a restart carries on.  Returns the running query.
    """
    paths = scoring.ScoringPaths(predictions=f"{folder}/predictions", quarantine=f"{folder}/quarantine",
                                 batch_log=f"{folder}/batch_log", checkpoint=f"{folder}/checkpoint")
    source = stream_sources.read_kafka_topic(spark, servers, topic)
    return scoring.start_scoring(spark, source, model, paths)


def score_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic through the live scorer; the resulting predictions table."""
    run = _run_folder(spark, "score_transaction_stream", data_dir)
    paths = _score_topic(spark, data_dir, run, _replayed_topic(spark, data_dir, run))
    return scoring.read_scored(spark, paths.predictions)


def replay_test_split_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the labelled test rows through the live scorer, and set its flags beside labels and offline scores.

    Recall and precision of both are logged and stored in the run's folder.
    """
    run = _run_folder(spark, "replay_test_split_live", data_dir)
    inputs = training.score(_inputs(spark, data_dir).where("split = 'test'"), _saved_model(spark, data_dir))
    offline = inputs.dropDuplicates(["idx"]).select(
        "idx", LABEL, F.col("fraud_probability").alias("offline_probability"),
        F.col("fraud_prediction").alias("offline_prediction"))
    test = _history(spark, data_dir).where("split = 'test'").select("idx").distinct()
    raw = _raw_history(spark, data_dir).join(test, "idx", "left_semi").dropDuplicates(["idx"])
    stream_sources.stage_file_topic(messages.as_delivered(raw, TOPIC), f"{run}/topic")
    paths = _score_topic(spark, data_dir, run, stream_sources.read_file_topic(spark, f"{run}/topic"))
    live_scores = scoring.read_scored(spark, paths.predictions).select(
        "idx", F.col("fraud_probability").alias("live_probability"), F.col("fraud_prediction").alias("live_prediction"))
    work_path(spark)  # the checkpoint folder
    both = offline.join(live_scores, "idx", "left").select(
        "idx", LABEL, "live_probability", "live_prediction", "offline_probability", "offline_prediction").checkpoint()
    quality = metrics.flag_quality(both, {"live": "live_prediction", "offline": "offline_prediction"})
    quality.write.mode("overwrite").parquet(f"{run}/quality")
    for row in quality.collect():
        LOG.info("%s: recall %s, precision %s", row["scores"], row["recall"], row["precision"])
    return both


def stream_batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows taken, scored and quarantined per micro-batch of the scoring stream."""
    run = _run_folder(spark, "stream_batch_row_counts", data_dir)
    paths = _score_topic(spark, data_dir, run, _replayed_topic(spark, data_dir, run))
    return sinks.read_batches(spark, paths.batch_log, scoring.BATCH_LOG_SCHEMA).drop(sinks.BATCH)


# Input rows for each part of a stream's state, at most.
_ROWS_PER_STATE_PART = 250_000


def _state_parts(spark: SparkSession, rows: int) -> int:
    """Parts for the state of a stream over so many rows, at most the session's shuffle partitions.

    In each micro-batch every part writes files of its own, however little changes in it.
    All cores get equally many.
    """
    cores = spark.sparkContext.defaultParallelism
    wanted = cores * max(1, math.ceil(rows / (_ROWS_PER_STATE_PART * cores)))
    return min(wanted, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _store_stream(stream: DataFrame, run: str, name: str, mode: str, write, rows: int) -> None:
    """Run a stream over all its input of ``rows`` rows, handing each micro-batch to ``write``."""
    spark = stream.sparkSession
    with settings(spark, {"spark.sql.shuffle.partitions": str(_state_parts(spark, rows))}):
        query = (stream.writeStream.outputMode(mode).foreachBatch(write)
                 .option("checkpointLocation", f"{run}/checkpoint").queryName(name)
                 .trigger(availableNow=True).start())
        _run_to_end(query)


def _latest_rows(stream: DataFrame, run: str, name: str, keys: list[str], schema: str, rows: int) -> DataFrame:
    """The last version of each key of a streaming aggregate over ``rows`` rows."""
    result = f"{run}/result"
    _store_stream(stream, run, name, "update", sinks.changelog_writer(result, keys), rows)
    return sinks.read_latest(stream.sparkSession, result, keys, schema)


def continuous_card_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-card history kept across micro-batches of the message stream."""
    run = _run_folder(spark, "continuous_card_history_stream", data_dir)
    stream = card_state.continuous_card_history(_good_stream(spark, data_dir, run, _CARD_BACKLOG_BATCHES))
    with card_state.keyed_state(spark):
        _store_stream(stream, run, "continuous_card_history", "append", sinks.batch_writer(f"{run}/result"),
                      _messages(spark, data_dir).count())
    return card_state.settled_history(sinks.read_batches(spark, f"{run}/result", card_state.OUTPUT_SCHEMA))


def dedupe_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivery and copy count per transaction id, kept as stream state."""
    run = _run_folder(spark, "dedupe_redelivered_messages", data_dir)
    stream = live.first_deliveries(_good_stream(spark, data_dir, run))
    with card_state.keyed_state(spark):
        return _latest_rows(stream, run, "dedupe_redelivered", ["trans_num"],
                            "trans_num string, topic string, partition int, offset long, copies long",
                            _messages(spark, data_dir).count())


def event_time_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good messages per event-time hour, with a watermark that drops very late rows."""
    run = _run_folder(spark, "event_time_window_counts", data_dir)
    stream = live.event_time_window_counts(_good_stream(spark, data_dir, run))
    return _latest_rows(stream, run, "event_time_window_counts", ["window_start"],
                        "window_start timestamp_ntz, window_end timestamp_ntz, "
                        "messages long", _messages(spark, data_dir).count())


def _prediction_stream(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """The stored table laid out by month in the run folder, read back as a stream."""
    path = f"{run}/table"
    predictions.write_by_month(_predictions(spark, data_dir), path, replace_all=True)
    return predictions.read_table_stream(spark, path)


def live_transactions_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per 30-second insert bucket, kept up to date as the table grows."""
    run = _run_folder(spark, "live_transactions_over_time", data_dir)
    stream = live.transactions_over_time(_prediction_stream(spark, data_dir, run))
    return _latest_rows(stream, run, "live_transactions_over_time", ["t"], "t long, count long",
                        _predictions(spark, data_dir).count())


def live_flagged_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged rows per 30-second insert bucket, kept up to date."""
    run = _run_folder(spark, "live_flagged_over_time", data_dir)
    stream = live.transactions_over_time(_prediction_stream(spark, data_dir, run), flagged_only=True)
    return _latest_rows(stream, run, "live_flagged_over_time", ["t"], "t long, count long",
                        _predictions(spark, data_dir).count())


def live_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band counts of all and of flagged rows, kept up to date."""
    run = _run_folder(spark, "live_amount_histogram", data_dir)
    stream = live.amount_histograms(_prediction_stream(spark, data_dir, run))
    return _latest_rows(stream, run, "live_amount_histogram", ["band_set", "log_range"],
                        "band_set string, log_range string, transactions long", _predictions(spark, data_dir).count())


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh of all eight live panels over the last three hours of inserts.

    The refresh time is the table's latest insert, so the panels show the
    three hours before the last write.
    """
    table = _predictions(spark, data_dir)
    latest = table.agg(F.max("inserted_at")).first()[0]
    if latest is None:
        return spark.createDataFrame([], refresh.PANEL_SCHEMA)
    work_path(spark)  # the checkpoint folder
    cached: list[DataFrame] = []
    panels = refresh.refresh_panels(table, latest, cached=cached).checkpoint()
    for frame in cached:
        frame.unpersist()
    return panels
