"""Mend quarantined messages whose fault has one sure correction.

Two faults can be put right without guessing.  An amount written with a decimal comma
splits into two fields (``12,50``); joined again they give the line its 23 fields.  An
event time that is no real time can be taken from ``unix_time``, which tells the same
moment.  A corrected line then has to pass every check that other messages pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import from_epoch_seconds, parse_event_time
from riskloom.schema import HISTORY_COLUMNS, TYPED_TRANSACTION_FIELDS
from riskloom.session import work_path
from riskloom.sources.messages import CSV_OPTIONS, csv_field, field_count, with_parsed

FIELDS = len(HISTORY_COLUMNS)
AMOUNT, TIME, UNIX_TIME = (HISTORY_COLUMNS.index(c) for c in ("amt", "trans_date_trans_time", "unix_time"))
# The years 1 to 9999, in seconds from 1970: what a four-digit year can tell.
SECONDS = (-62135596800, 253402300799)


def _time_text(seconds: Column) -> Column:
    """Epoch seconds given as text, as ``yyyy-MM-dd HH:mm:ss``; null if they are no such time."""
    number = F.when(seconds.rlike(r"^[+-]?[0-9]+\z"), seconds.try_cast("bigint"))
    return from_epoch_seconds(F.when(number.between(*SECONDS), number)).cast("string")


def with_repairs(quarantined: DataFrame) -> DataFrame:
    """Add ``repair`` ('amount', 'time' or 'both'; null if it can't be mended) and the typed fields as ``_t_<name>``.

    ``quarantined`` has the columns of :func:`riskloom.sources.messages.quarantine_messages`.
    """
    n = field_count(F.col("value"))
    schema = ", ".join(f"f{i} string" for i in range(FIELDS + 1))
    raw = F.from_csv(F.when(n.isin(FIELDS, FIELDS + 1), F.col("value")), schema, CSV_OPTIONS)
    # A generator keeps the optimizer from splitting the line again for every field below.
    split = quarantined.select("*", F.inline(F.array(F.struct(raw.alias("_raw"), n.alias("_fields")))))
    field = [F.col("_raw")[f"f{i}"] for i in range(FIELDS + 1)]
    comma = F.coalesce((F.col("_fields") == FIELDS + 1) & field[AMOUNT].rlike(r"^-?[0-9]+\z")
                       & field[AMOUNT + 1].rlike(r"^[0-9]{2}\z"), F.lit(False))
    whole = [field[i] if i < AMOUNT else F.when(F.col("_comma"), F.concat_ws(".", field[i], field[i + 1]) if i == AMOUNT
                                                else field[i + 1]).otherwise(field[i]) for i in range(FIELDS)]
    joined = (split.withColumn("_comma", comma)
              .select(*quarantined.columns, "_comma", F.inline(F.array(F.struct(
                  F.array(*whole).alias("_line"), ((F.col("_fields") == FIELDS) | F.col("_comma")).alias("_whole"))))))
    time = _time_text(F.col("_line")[UNIX_TIME])
    late = F.col("_whole") & parse_event_time(F.col("_line")[TIME]).isNull() & time.isNotNull()
    line = F.transform("_line", lambda c, i: csv_field(F.when(F.col("_late") & (i == TIME), time).otherwise(c)))
    repair = (F.when(F.col("_comma") & F.col("_late"), "both").when(F.col("_comma"), "amount")
              .when(F.col("_late"), "time"))
    mended = (joined.withColumn("_late", late).withColumn("repair", repair)
              .withColumnsRenamed({"value": "_value", "reason": "_first_reason"})
              .withColumn("value", F.when(F.col("repair").isNotNull(), F.array_join(line, ","))))
    checked = with_parsed(mended)
    return checked.select(
        *[F.col({"value": "_value", "reason": "_first_reason"}.get(c, c)).alias(c) for c in quarantined.columns],
        F.when(F.col("_reason").isNull(), F.col("repair")).alias("repair"),
        *[f"_t_{name}" for name, _ in TYPED_TRANSACTION_FIELDS])


def repair_quarantine(spark: SparkSession, quarantine: str, repaired: str) -> None:
    """Move the messages that can be mended from one table folder to the other, which is replaced.

    The repaired messages are stored before any leaves the quarantine, so a run that ends
    between the two steps can be repeated.  If it ends while the quarantine is written
    again, fill that table from the topic first.
    """
    work_path(spark)  # the checkpoint folder
    table = spark.read.parquet(quarantine)
    found = with_repairs(table).checkpoint()
    (found.where("repair IS NOT NULL")
     .select("topic", "partition", "offset", "repair",
             *[F.col(f"_t_{name}").alias(name) for name, _ in TYPED_TRANSACTION_FIELDS])
     .write.mode("overwrite").parquet(repaired))
    found.where("repair IS NULL").select(*table.columns).write.mode("overwrite").parquet(quarantine)
