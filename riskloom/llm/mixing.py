"""Mix sources of documents to target shares of a training stream.

Each source's documents are shuffled and laid end to end, repeated as often as its
target asks, and cut into blocks of equal numbers of words.  A low-discrepancy
sequence deals the slots of the training stream to the sources, so that every
stretch of the stream holds the sources close to their shares; the n-th slot of a
source gets its n-th block.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import table, work_root

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1024
MOST_REPEATS = 3
SHARD_ROWS = 10_000
FEW_SOURCES = 100_000  # a table of so many is small enough to broadcast

#: A source's weight from its number (from 0, in code point order) and its size in words.
Weights = Callable[[Column, Column], Column]


def cycling_weights(number: Column, size: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3 and so on."""
    return 1.0 + number % 3


def tempered_weights(number: Column, size: Column, power: float = 0.7) -> Column:
    """Weights that grow more slowly than the sources, so that small ones gain."""
    return F.greatest(size, F.lit(1)) ** power


def numbered_sources(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``source_no``: the sources in code point order, null last."""
    ordered = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .orderBy(F.col("source").asc_nulls_last()).withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    parts = ordered.groupBy(F.shiftright("_place", 33).alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))  # a row per partition
    number = F.col("_offset") + F.col("_place").bitwiseAND((1 << 33) - 1)
    return (ordered.join(F.broadcast(offsets), F.shiftright("_place", 33) == F.col("_part"))
            .select("source", "source_size", number.alias("source_no")))


def with_targets(sources: DataFrame, weights: Weights, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target``, the words to take from each source: all sizes together, shared by weight.

    No target exceeds ``most_repeats`` times its source's size; what lies above is
    shared again among the other sources until none is above.  Each time, one aggregate
    finds how many words a weight of 1 stands for.
    """
    sources = sources.withColumn("_weight", weights(F.col("source_no"), F.col("source_size")).cast("double"))
    most = most_repeats * F.col("source_size")
    level, seen = 0.0, None
    while level != seen:
        seen = level
        full = most < level * F.col("_weight")
        whole, held, free = sources.agg(F.sum("source_size"), F.sum(F.when(full, most)),
                                        F.sum(F.when(~full, F.col("_weight")))).first()
        # Sources that are full stay so: the others' share only grows.
        level = max(level, ((whole or 0) - (held or 0)) / free if free else level)
    return sources.withColumn("target", F.least(most.cast("double"), level * F.col("_weight"))).drop("_weight")


def _with_rank(rows: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows of the same keys that come before a row.

    ``order`` begins with a column that cuts the order into shards of bounded size:
    shards are summed first, so no task sorts a whole key.
    """
    shard = order[0]
    totals = rows.groupBy(*keys, shard).agg(F.sum(value).alias("_total"))  # a row for each shard of a key
    before = Window.partitionBy(*keys).orderBy(shard).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, shard, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys, shard).orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(offsets, [*keys, shard])
            .withColumn(name, F.col("_offset") + F.col("_inside")).drop("_offset", "_inside"))


def _runs(rows: DataFrame, first: Column, count: Column, name: str) -> DataFrame:
    """Repeat each row for ``count`` numbers from ``first`` on, without making long arrays."""
    begin, end = F.col("_begin"), F.col("_end")
    return (rows.withColumns({"_begin": first, "_end": first + count}).filter("_begin < _end")
            .withColumn("_begin", F.explode(F.sequence(begin, end - 1, F.lit(SHARD_ROWS).cast("long"))))
            .withColumn(name, F.explode(F.sequence(begin, F.least(begin + SHARD_ROWS, end) - 1))).drop("_begin", "_end"))


def _schedule(sources: DataFrame) -> DataFrame:
    """``slot``, ``source_no``, ``block``: which block of which source fills each slot.

    ``sources`` has ``source_no`` and ``slots``, the number of its blocks.  Laid end to
    end, these fill places from 0 to the total.  Slot n is dealt the place at the
    fractional part of n times the golden ratio (in whole numbers, modulo 2**32).  Such
    points miss a source's exact number by a few slots: surplus slots are left out,
    and missing blocks come at the end.
    """
    spark = sources.sparkSession
    total, count = sources.agg(F.coalesce(F.sum("slots"), F.lit(0)), F.count(F.lit(1))).first()
    ends = _with_rank(sources.withColumn("_shard", F.floor(F.col("source_no") / SHARD_ROWS)), [], ["_shard", "source_no"],
                      "slots", "_first")
    places = _runs(ends.select("source_no", "_first", "slots"), F.col("_first"), F.col("slots"), "_place")
    point = (F.col("id") % (1 << 31)) * 2654435769 % (1 << 32) / float(1 << 32)
    points = spark.range(total).select(
        F.col("id").alias("slot"), F.expr(f"id div {SHARD_ROWS}").alias("_shard"), F.lit(1).alias("_one"),
        F.floor(point * total).alias("_place"))
    dealt = points.join(places.select("_place", "source_no"), "_place").drop("_place").checkpoint()
    ranked = _with_rank(dealt, ["source_no"], ["_shard", "slot"], "_one", "block")
    wanted = sources.select("source_no", "slots").join(
        dealt.groupBy("source_no").agg(F.count(F.lit(1)).alias("_dealt")), "source_no", "left").fillna(0, ["_dealt"])
    late = (_runs(wanted, F.col("_dealt"), F.col("slots") - F.col("_dealt"), "block")
            .select((total + F.col("block") * count + F.col("source_no")).alias("slot"), "source_no", "block"))
    return (ranked.join(wanted, "source_no").filter("block < slots")
            .select("slot", "source_no", "block").unionByName(late))


class Mix:
    """The documents of a mix, and the stream they make.

    ``docs`` needs ``doc_id`` (unique), ``source`` and ``text``; other columns are
    ignored.  A document's size is its number of words; null and blank texts have
    none and are never taken.  Sources are numbered in code point order, a null source
    last, and ``weights`` gives a weight for each from its number and size.
    """

    def __init__(self, docs: DataFrame, weights: Weights = cycling_weights,
                 block_words: int = BLOCK_WORDS):
        work_root(docs.sparkSession)
        sizes = docs.select("doc_id", "source", F.coalesce(
            F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
        words = F.least(F.round("target").cast("long"), MOST_REPEATS * F.col("source_size"))
        self.sources = (with_targets(numbered_sources(sizes), weights).withColumn("_words", words)
                        .withColumn("slots", F.ceil(F.col("_words") / block_words)).checkpoint())
        self.block_words = block_words
        shards = sizes.count() // SHARD_ROWS + 1
        sources = self.sources.withColumnRenamed("source", "_source").drop("slots")
        if sources.count() <= FEW_SOURCES:
            sources = F.broadcast(sources)
        placed = (sizes.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
                  .withColumn("_order", F.xxhash64("doc_id", F.lit("mix")))
                  .withColumn("_shard", F.pmod("_order", F.lit(shards))))
        #: One row per document; ``begin``: words of its source before it in shuffled order.
        self.documents = _with_rank(placed, ["source_no"], ["_shard", "_order", "doc_id"], "size",
                                    "begin").drop("_shard", "_order")

    def stream(self) -> DataFrame:
        """Pieces of documents by slot: ``slot``, ``doc_id``, ``first_word``, ``n_words``, ``copy``.

        ``first_word`` and ``copy``, the number of times that the document was laid out before, count from 0.
        """
        rounds = F.explode(F.array(*[F.lit(i) for i in range(MOST_REPEATS)]))
        size = self.block_words
        runs = (self.documents.filter("size > 0").withColumn("_round", rounds)
                .withColumn("_from", F.col("begin") + F.col("_round") * F.col("source_size"))
                .withColumn("_to", F.least(F.col("_from") + F.col("size"), F.col("_words")))
                .filter("_from < _to"))
        pieces = (runs.withColumn("block", F.explode(F.expr(f"sequence(_from div {size}, (_to - 1) div {size})")))
                  .withColumn("_first", F.greatest("_from", F.col("block") * size))
                  .withColumn("_last", F.least("_to", (F.col("block") + 1) * size)))
        return pieces.join(_schedule(self.sources), ["source_no", "block"]).select(
            "slot", "doc_id", (F.col("_first") - F.col("_from")).alias("first_word"),
            (F.col("_last") - F.col("_first")).alias("n_words"), F.col("_round").alias("copy"))


def mix_documents(docs: DataFrame, weights: Weights = cycling_weights) -> DataFrame:
    """The rows of ``docs``, all columns, as often as a mix takes them and in its order.

    Whole documents only: one of which the mix takes a part counts if that is half of
    it or more.  Documents without words go.  Each copy stands where its first slot is,
    so every stretch of the rows, and of each file written from them, is mixed.
    """
    mix = Mix(docs, weights)
    slots = F.array(*[F.min(F.when(F.col("copy") == i, F.col("slot"))) for i in range(MOST_REPEATS)])
    copies = (mix.stream().groupBy("doc_id").agg(F.sum("n_words").alias("taken"), slots.alias("_slots"))
              .join(mix.documents.select("doc_id", "size"), "doc_id")
              .select(F.col("doc_id").alias("_id"), "_slots", F.round(F.col("taken") / F.col("size")).cast("int").alias("_times"))
              .filter("_times > 0"))
    # Packed away, the columns of ``docs`` may have any names.
    return (docs.select(F.struct("*").alias("_row")).join(copies, F.col("_row.doc_id") == F.col("_id"))
            .withColumn("_slot", F.explode(F.slice("_slots", F.lit(1), F.col("_times"))))
            .repartitionByRange("_slot").sortWithinPartitions("_slot", "_id").select("_row.*"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's target, the words that the mix takes from it and its first slot.

    ``first_slot`` is null for a document that is not taken.
    """
    mix = Mix(table(spark, data_dir, "documents"))
    taken = mix.stream().groupBy("doc_id").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
    return mix.documents.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot")
