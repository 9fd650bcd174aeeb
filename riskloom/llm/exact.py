"""Find documents whose texts are identical apart from white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import table, work_root

BLANKS = r"[\x20\x09-\x0D]+"


def without_blanks(text: Column) -> Column:
    """The text without any white space; null becomes empty."""
    return F.coalesce(F.regexp_replace(text, BLANKS, ""), F.lit(""))


def content_hash(text: Column) -> Column:
    """128-bit hash of a text."""
    return F.unhex(F.md5(text))


def _describe(grouped, same: Column) -> DataFrame:
    """Size, keeper and digest of each group of rows with equal texts."""
    return grouped.agg(
        F.count(F.lit(1)).alias("group_size"),
        # Most characters first, then the smallest id.
        F.min(F.struct((-F.col("chars")).alias("fewer"), "doc_id"))["doc_id"].alias("keep_id"),
        F.sha2(F.min("body").cast("binary"), 256).alias("text_sha256"), same.alias("same"))


def exact_groups(docs: DataFrame, hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per row of ``docs``: the group of equal texts it belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts are
    equal if they match after all white space is deleted; null and blank texts are
    equal to the empty text.  Of each group the row with the most characters in the
    original text stays, then the one with the smallest id (a null id counts as
    smallest).  Rows that repeat an id stay or go together.

    Rows are grouped by ``hashed`` text.  The smallest and the largest text of each
    group are compared byte by byte; if they differ, different texts share a hash
    and those rows are grouped by the text itself.
    """
    work_root(docs.sparkSession)
    bodies = docs.select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("chars"),
                         without_blanks(F.col("text")).alias("body"))
    bodies = bodies.withColumn("hash", hashed(F.col("body")))
    groups = _describe(bodies.groupBy("hash"), F.min("body") == F.max("body")).checkpoint()
    columns = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
               "text_sha256"]
    found = (bodies.select("doc_id", "hash").join(groups.filter("same"), "hash").select(*columns))
    mixed = groups.filter("not same").select("hash")
    if mixed.isEmpty():
        return found
    apart = bodies.join(mixed, "hash", "left_semi")
    by_text = _describe(apart.groupBy("hash", "body"), F.lit(True))
    return found.unionByName(apart.select("doc_id", "hash", "body").join(by_text, ["hash", "body"]).select(*columns))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that stay when equal texts are reduced to one."""
    dropped = exact_groups(docs).filter("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["_dropped"]), "left_anti")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of equal texts it belongs to and whether it stays."""
    return exact_groups(table(spark, data_dir, "documents"))
