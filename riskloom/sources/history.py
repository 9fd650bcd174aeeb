"""Labelled transaction history: reading, validation and quarantine.

History arrives as files with a fixed 23-field schema.  A row is usable when
its event time is a real ``yyyy-MM-dd HH:mm:ss`` time (spaces and tabs around
it are ignored) and its birth date is missing or a real ``yyyy-MM-dd`` date.
Rows that fail are set aside with a reason instead of stopping the load, so
valid rows plus quarantined rows always give back the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import parse_date, parse_event_time
from riskloom.schema import HISTORY_COLUMNS, HISTORY_SCHEMA

# Labelled rows before this event time train the model; the rest test it.
TRAIN_CUTOFF = "2025-05-01 00:00:00"


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read history CSV files with a header, standard quoting and the fixed schema.

    Quoted fields may hold line breaks, so a file can't be split and is one task's work:
    keep a large history in many files.
    """
    return (spark.read.schema(HISTORY_SCHEMA)
            .option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("mode", "PERMISSIVE")
            .csv(path))


def with_validation(df: DataFrame) -> DataFrame:
    """Add the parsed ``_event_ts``, ``_dob`` and ``_reason`` (null for valid rows)."""
    ts = parse_event_time("trans_date_trans_time")
    dob = parse_date("dob")
    reason = (F.when(ts.isNull(), F.lit("bad_event_time"))
              .when(F.col("dob").isNotNull() & dob.isNull(), F.lit("bad_dob")))
    return df.withColumns({"_event_ts": ts, "_dob": dob, "_reason": reason})


def load_labelled_history(df: DataFrame) -> DataFrame:
    """Valid rows with all 23 columns; event time and birth date typed."""
    checked = with_validation(df)
    return (checked.where(F.col("_reason").isNull())
            .select(*[F.col("_event_ts").alias(c) if c == "trans_date_trans_time"
                      else F.col("_dob").alias(c) if c == "dob" else F.col(c)
                      for c in HISTORY_COLUMNS]))


def history_quarantine(df: DataFrame) -> DataFrame:
    """Rows that fail validation, with their raw time texts and the reason."""
    return (with_validation(df).where(F.col("_reason").isNotNull())
            .select("idx", "trans_num", "trans_date_trans_time", "dob",
                    F.col("_reason").alias("reason")))


def with_split(df: DataFrame, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Add ``split``: 'train' before the cutoff event time, 'test' from it on."""
    return df.withColumn("split", F.when(F.col("trans_date_trans_time") <
                                         F.lit(cutoff).cast("timestamp_ntz"), "train")
                         .otherwise("test"))


def write_quarantine(df: DataFrame, path: str) -> None:
    """Store quarantined rows as their own table (replaced on each run)."""
    history_quarantine(df).write.mode("overwrite").parquet(path)
