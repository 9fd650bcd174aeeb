"""Score transactions that reached the topic but never the predictions table.

A micro-batch that fails for good leaves a gap.  Comparing the topic with the table by
transaction id finds it, whatever caused it, and what is missing is scored and
appended.  The comparison also makes the repair repeatable: after an interrupted run,
the next one finds only what is missing still.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import work_root
from riskloom.sources import messages, predictions
from riskloom.streaming.scoring import scored_rows

DELIVERY = ["topic", "partition", "offset"]


def unscored_deliveries(topic: DataFrame, stored: DataFrame) -> DataFrame:
    """The first delivery of each transaction on the topic that ``stored`` lacks.

    ``topic`` holds raw messages; bad ones, and those without a transaction id, can't be
    missing.  To repair a known outage, give only the messages and the stored rows of
    that time and some days around it: both sides are shuffled by transaction id.
    """
    missing = (messages.good_messages(topic).where(F.col("trans_num").isNotNull())
               .join(stored.select("trans_num"), "trans_num", "left_anti"))
    first = F.min_by(F.struct(*missing.columns), F.struct("timestamp", *DELIVERY))
    return missing.groupBy("trans_num").agg(first.alias("r")).select("r.*")


def recover_unscored(spark: SparkSession, topic: DataFrame, path: str, model: PipelineModel,
                     inserted_at: datetime, threshold: float = 0.3) -> DataFrame:
    """Append the missing transactions to the table at ``path``, scored as one batch.

    Returns the recovered rows with the message each came from.  Afterwards every
    transaction on the topic is stored; a second run finds and adds nothing.
    """
    work_root(spark)
    table = predictions.read_table(spark, path)
    found = scored_rows(unscored_deliveries(topic, table), model, inserted_at, threshold, keep=DELIVERY).checkpoint()
    rows = found.drop(*DELIVERY)
    if "batch_id" in table.columns:  # a folder of its own among those of the scorer's batches
        rows = rows.withColumn("batch_id", F.lit(-1).cast("long"))
    parts = [c for c in (predictions.PARTITION, "batch_id") if c in table.columns]
    predictions.with_event_month(rows).write.mode("append").partitionBy(*parts).parquet(path)
    return found
