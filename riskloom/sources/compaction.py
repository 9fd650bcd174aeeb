"""Merge the many small files of a table partitioned by event month into few ordered ones.

Appending every few seconds leaves a month with thousands of files.  Compaction first
copies the rows of such months beside the table, notes that the copy is whole, and only
then replaces the months from it.  If it is interrupted, the table may lack a month, but
the copy does not: the next run replaces the noted months again before anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import exists
from riskloom.sources.predictions import PARTITION, _ORDER, read_table

FILE_BYTES = 128 << 20


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """``event_month``, ``path`` and ``length`` of every data file, without reading their content."""
    return (spark.read.format("binaryFile").option("basePath", path).option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", False).load(path).select(PARTITION, "path", "length"))


def month_files(spark: SparkSession, path: str) -> DataFrame:
    """Number and bytes of the data files of every month."""
    return data_files(spark, path).groupBy(PARTITION).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def _in_files(rows: DataFrame, wanted: dict[int, int]) -> DataFrame:
    """Deal each month's rows to the wanted number of files, by time ranges of about equal size."""
    seconds = F.unix_micros(F.col(_ORDER[0]).cast("timestamp"))
    most = max(wanted.values())
    number = F.lit(0)
    if most > 1:
        # One row for each month, with up to as many cuts as the largest month has files.
        grid = [i / most for i in range(1, most)]
        cuts = rows.groupBy(PARTITION).agg(F.percentile_approx(seconds, grid, 10_000).alias("cuts"))
        rows = rows.join(F.broadcast(cuts), PARTITION)
        below = F.size(F.filter("cuts", lambda cut: cut < seconds))
        files = F.create_map(*[F.lit(x) for pair in wanted.items() for x in pair])[F.col(PARTITION)]
        number = F.floor(below * files / most).cast("int")
    firsts, first = {}, 0
    for month, files in sorted(wanted.items()):
        firsts[month] = first
        first += files
    offset = F.create_map(*[F.lit(x) for pair in firsts.items() for x in pair])[F.col(PARTITION)]
    return (rows.withColumn("_file", offset + number).repartitionById(first, F.col("_file"))
            .drop("_file", "cuts").sortWithinPartitions(PARTITION, *_ORDER))


def finish_compaction(spark: SparkSession, path: str, copy: str) -> None:
    """Replace the months that a whole copy is there for; without one, do nothing."""
    if not exists(spark, f"{copy}/months/_SUCCESS"):
        return
    wanted = {r[PARTITION]: r["files"] for r in spark.read.parquet(f"{copy}/months").collect()}
    if not wanted:
        return
    rows = read_table(spark, f"{copy}/rows")
    (_in_files(rows, wanted).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", 0).partitionBy(PARTITION).parquet(path))
    # Nothing is left to do; empty tables free the space of the copy.
    spark.createDataFrame([], f"{PARTITION} int, files int").write.mode("overwrite").parquet(f"{copy}/months")
    rows.limit(0).write.mode("overwrite").parquet(f"{copy}/rows")


def compact_by_month(spark: SparkSession, path: str, copy: str, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite each month that has more files than its size needs, ordered by event time and idx.

    ``copy`` is a folder beside the table for this function alone; give the same one on
    every run.  Rows and their repeats stay as they are, and compacting again changes
    nothing.  Nobody may append to a month while it is being compacted, or between an
    interrupted run and the next.
    """
    finish_compaction(spark, path, copy)
    months = month_files(spark, path).collect()
    wanted = {r[PARTITION]: max(1, -(-r["bytes"] // file_bytes)) for r in months}
    wanted = {r[PARTITION]: wanted[r[PARTITION]] for r in months if r["files"] > wanted[r[PARTITION]]}
    if not wanted:
        return
    rows = read_table(spark, path).where(F.col(PARTITION).isin(list(wanted)))
    rows.write.mode("overwrite").partitionBy(PARTITION).parquet(f"{copy}/rows")
    spark.createDataFrame(list(wanted.items()), f"{PARTITION} int, files int").coalesce(1) \
        .write.mode("overwrite").parquet(f"{copy}/months")
    finish_compaction(spark, path, copy)


def compaction_report(spark: SparkSession, path: str, copy: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Compact the table; per month its rows, and its files before and after."""
    # One row for each month, counted before the files change.
    before = spark.createDataFrame([(r[PARTITION], r["files"]) for r in month_files(spark, path).collect()],
                                   f"{PARTITION} int, files_before long")
    compact_by_month(spark, path, copy, file_bytes)
    after = month_files(spark, path).select(PARTITION, F.col("files").alias("files_after"))
    rows = read_table(spark, path).groupBy(PARTITION).agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(before, PARTITION).join(after, PARTITION).select(PARTITION, "rows", "files_before", "files_after")
