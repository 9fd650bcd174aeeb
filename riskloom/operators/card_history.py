"""Per-card history features that survive a card holding a large share of rows.

For every row: how many rows of the same card (within a scope such as the
split or micro-batch) come before it, and the mean amount over it and up to
``frame - 1`` rows just before it.  A plain window partitioned by card puts a
card's whole history into one task, and one pooled card can hold a tenth or a
third of all rows.  Cards with more than ``max_chunk_rows`` rows are therefore
cut into consecutive chunks of about equal size that are windowed in parallel.  The cuts
come from a quantile sketch of the card's event times, and where very many rows share
one time, from one of the next order column as well.

* Each chunk's count is offset by the sizes of the chunks before it, and
* each chunk is given a *halo*: copies of the ``frame - 1`` rows that precede
  it, so its first rows' means see the right neighbours.

Only small tables travel besides the rows themselves: the heavy cards (at most
``rows / max_chunk_rows`` of them), one offset per chunk, and the halo rows.
The result is exactly the single-window result, whatever the chunking.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import epoch_micros

# Rows of one card that one window task handles at most before it is chunked.
DEFAULT_MAX_CHUNK_ROWS = 4_000_000


def _same(left: DataFrame, right: DataFrame, keys: list[str], prefix: str):
    return reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(right[prefix + k]) for k in keys])


def card_history(df: DataFrame, scope: list[str], card: str = "cc_num",
                 order: tuple[str, ...] = ("trans_date_trans_time", "idx"),
                 amount: str = "amt", frame: int = 10,
                 max_chunk_rows: int = DEFAULT_MAX_CHUNK_ROWS,
                 count_col: str = "tx_count_user", mean_col: str = "amt_mean_user",
                 rows_bound: int | None = None) -> DataFrame:
    """Add ``count_col`` (int) and ``mean_col`` (double) to ``df``.

    ``order[0]`` is the event time; the other order columns break ties.  NaN
    and null amounts are skipped by the mean but keep their place in the frame.
    ``rows_bound``, when the caller knows ``df`` holds at most that many rows
    (a capped micro-batch), skips the search for heavy cards.
    """
    keys = [*scope, card]
    amt = F.col(amount)
    base = df.withColumns({
        "_amt": F.when(F.isnan(amt), F.lit(None).cast("double")).otherwise(amt.cast("double")),
        "_t": epoch_micros(order[0]),
    })
    if rows_bound is not None and rows_bound <= max_chunk_rows:
        w = Window.partitionBy(*keys).orderBy(*order)
        return (base.withColumns({
            count_col: (F.row_number().over(w) - 1).cast("int"),
            mean_col: F.avg("_amt").over(w.rowsBetween(-(frame - 1), 0)),
        }).drop("_amt", "_t"))
    stats = (base.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > F.lit(max_chunk_rows)))
    # At most rows / max_chunk_rows cards qualify, so this list stays small.
    heavy = stats.collect()
    if not heavy:
        w = Window.partitionBy(*keys).orderBy(*order)
        return (base.withColumns({
            count_col: (F.row_number().over(w) - 1).cast("int"),
            mean_col: F.avg("_amt").over(w.rowsBetween(-(frame - 1), 0)),
        }).drop("_amt", "_t"))
    return _chunked_history(base, heavy, keys, order, frame, max_chunk_rows, count_col, mean_col)


def _join_small(rows: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    """Add the other columns of ``small``, a row per heavy card or so, where all keys are the same or null."""
    named = small.withColumnsRenamed({k: f"_h_{k}" for k in keys})
    return rows.join(F.broadcast(named), _same(rows, named, keys, "_h_"), "left").drop(*[f"_h_{k}" for k in keys])


def _with_chunks(base: DataFrame, heavy, keys: list[str], order: tuple[str, ...], max_chunk_rows: int) -> DataFrame:
    """Add ``_heavy``, and ``_chunk``: the number of a row's chunk along its card."""
    key_types = {f.name: f.dataType.simpleString() for f in base.schema.fields if f.name in keys}
    counts = {i: -(-r["_n"] // max_chunk_rows) for i, r in enumerate(heavy)}
    most = max(counts.values())
    cards = base.sparkSession.createDataFrame(
        [(*[r[k] for k in keys], most // counts[i]) for i, r in enumerate(heavy)],
        ", ".join([f"`{k}` {key_types[k]}" for k in keys] + ["_step long"]))
    grid = [i / most for i in range(1, most)] or [0.5]

    def cuts(rows: DataFrame, value: str, by: list[str]) -> DataFrame:
        found = rows.groupBy(*by).agg(F.percentile_approx(value, grid, 10 * most).alias("_cuts"), F.first("_step").alias("_step"))
        # A card that needs fewer chunks than the heaviest takes only some of the cuts.
        return found.select(*by, F.filter("_cuts", lambda c, i: (i + 1) % F.col("_step") == 0).alias("_cuts"))

    def passed(value: str):
        return F.coalesce(F.size(F.filter("_cuts", lambda c: c < F.col(value))), F.lit(0))

    marked = _join_small(base, cards, keys)
    rows = marked.where(F.col("_step").isNotNull())
    by_time = cuts(rows, "_t", keys)
    out = (_join_small(marked, by_time, keys)
           .withColumns({"_chunk": F.when(F.col("_step").isNotNull(), passed("_t")).otherwise(0).cast("long"),
                         "_heavy": F.col("_step").isNotNull()}).drop("_cuts"))
    if len(order) > 1:
        # Times that two or more cuts fall on hold more than a chunk.
        crowded = (by_time.select(*keys, F.explode("_cuts").alias("_t")).groupBy(*keys, "_t")
                   .agg(F.count(F.lit(1)).alias("_times")).where("_times > 1").drop("_times"))
        crowded = crowded.withColumn("_crowded", F.lit(True))
        tied = _join_small(rows, crowded, [*keys, "_t"]).where("_crowded")
        out = (_join_small(out, cuts(tied, order[1], [*keys, "_t"]), [*keys, "_t"])
               .withColumn("_chunk", F.col("_chunk") * (most + 1) + F.when(F.col("_heavy"), passed(order[1])).otherwise(0))
               .drop("_cuts"))
    return out.drop("_step")


def _chunked_history(base: DataFrame, heavy, keys, order, frame, max_chunk_rows,
                     count_col, mean_col) -> DataFrame:
    chunked = _with_chunks(base, heavy, keys, order, max_chunk_rows)
    ckeys = [*keys, "_chunk"]
    heavy_rows = chunked.where("_heavy")

    # Offsets: rows of the card in earlier chunks.  One row per heavy chunk.
    sizes = heavy_rows.groupBy(*ckeys).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*ckeys, F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))

    # Tails: the last frame - 1 rows of each heavy chunk, ranked along the card.
    desc = Window.partitionBy(*ckeys).orderBy(*[F.col(c).desc() for c in order])
    tails = (heavy_rows.withColumn("_rd", F.row_number().over(desc))
             .where(F.col("_rd") <= frame - 1).drop("_rd"))
    along = Window.partitionBy(*keys).orderBy("_chunk", *order)
    tails = tails.withColumn("_tr", F.row_number().over(along))
    last_rank = tails.groupBy(*ckeys).agg(F.max("_tr").alias("_mr"))
    prev = (sizes.select(*ckeys).join(last_rank, ckeys, "left")
            .withColumn("_prev", F.max("_mr").over(before)).where(F.col("_prev").isNotNull())
            .select(*ckeys, "_prev"))
    # A tail row of rank r serves the chunks whose preceding tail rank p has
    # p - frame + 2 <= r <= p: an equality join after a small fan-out.
    fanned = tails.withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(frame - 2)))) \
        .withColumn("_prev", F.col("_tr") + F.col("_j"))
    halo = (fanned.drop("_chunk").join(prev.withColumnRenamed("_chunk", "_target"),
                                       [*keys, "_prev"])
            .withColumn("_chunk", F.col("_target")))
    cols = base.columns + ["_chunk"]
    unioned = (chunked.select(*cols, F.lit(False).alias("_halo"))
               .unionByName(halo.select(*cols, F.lit(True).alias("_halo"))))
    w = Window.partitionBy(*ckeys).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    out = (unioned.withColumns({
        "_local": F.sum(F.when(F.col("_halo"), 0).otherwise(1)).over(upto) - 1,
        mean_col: F.avg("_amt").over(w.rowsBetween(-(frame - 1), 0)),
    }).where(~F.col("_halo")))
    return (out.join(F.broadcast(offsets), ckeys, "left")
            .withColumn(count_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
                        .cast("int"))
            .select(*[c for c in base.columns if c not in ("_amt", "_t")], count_col, mean_col))
