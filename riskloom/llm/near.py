"""Link documents that share most of their word shingles, and keep one of each group.

1. Documents are counted for every shingle.  One with too many shingles of its own
   cannot be similar enough to any other, so most of a corpus ends here.
2. The rest is reduced to one document per set of shingles and gets MinHash
   signatures.  A multi-index join finds all pairs whose signatures differ in at
   most ``MOST_ERRORS`` slots: such a pair has a chunk with at most one error, so
   it agrees on that chunk with one slot left out.
3. In each bucket of that index all documents are compared with one centre; then
   only pairs that are not connected yet.  Every link is confirmed on full sets.

A bucket may hold thousands of versions of one text of which many fall just short of
a link.  Comparing all of them would take the square of their number.  But two of
them either share a shingle that few documents have, which an index of such shingles
finds, or they share only common ones, and then their counts of common shingles tell
whether they can be similar enough.  Only shingles that more than one group has by
then count: what all versions of one text share says nothing about another text, so
two large families of versions are told apart without comparing their members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.components import component_roots
from riskloom.llm.repeats import column_slices, map_with_counts
from riskloom.llm.words import Texts, mix, occurs_twice, window_hashes
from riskloom.session import table, work_root

SHINGLE_WORDS = 5
CHUNKS, CHUNK_SLOTS = 13, 5
SLOTS = CHUNKS * CHUNK_SLOTS
MOST_ERRORS = 2 * CHUNKS - 1
FEW = 50  # documents with a shingle that isn't common, or in a bucket that isn't crowded
SIZES = ["n_shingles", "n_met", "n_common"]
_FACTORS = mix(np.arange(1, SLOTS + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a slice, and where each text's begin (plus the total)."""
    starts, ends, firsts = part.word_spans()
    values, firsts = window_hashes(part.hashes(starts, ends, lower=True), firsts, SHINGLE_WORDS, keep_short=True)
    owner = np.repeat(np.arange(1, len(firsts), dtype=np.uint64), np.diff(firsts))
    new = ~occurs_twice(values ^ mix(owner), after_first=True)
    return values[new], np.concatenate(([0], np.cumsum(new)))[firsts]


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash signature of a set: 16 bits in each slot."""
    least = np.array([(shingles * factor).min() for factor in _FACTORS])
    return (least >> np.uint64(20)).astype(np.uint16)


def _describe_sets(docs: DataFrame, percent: int) -> DataFrame:
    """Shingle counts of all documents; set, digest and signature of those that may have a partner."""
    def windows(group: pa.Table) -> np.ndarray:
        found = [_shingles(part)[0] for part in column_slices(group)]
        return np.concatenate(found) if found else np.zeros(0, np.uint64)

    def describe(group: pa.Table, counts: np.ndarray) -> pa.Table:
        rows, at = [], 0
        for part in column_slices(group):
            values, firsts = _shingles(part)
            for a, b in zip(firsts[:-1], firsts[1:]):
                own, count = values[a:b], counts[at + a: at + b]
                sizes = (int(b - a), int((count > 1).sum()), int((count > FEW).sum()))
                if b == a or 100 * sizes[1] < percent * sizes[0]:
                    rows.append((*sizes, None, None, None, None))
                    continue
                order = np.argsort(own)
                own, rare = own[order], (count[order] > 1) & (count[order] <= FEW)
                digest = np.array([mix(own).sum(), mix(own * _FACTORS[0]).sum()]).tobytes()
                rows.append((*sizes, digest, signature(own).tobytes(), own.tobytes(), np.packbits(rare).tobytes()))
            at += len(values)
        columns = list(zip(*rows))
        kinds = [pa.int64()] * 3 + [pa.binary()] * 4
        return pa.Table.from_arrays([group["doc_id"].cast(pa.int64()), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                                    ["doc_id", *SIZES, "digest", "signature", "shingles", "rare"])

    return map_with_counts(docs, windows, describe, "doc_id long, n_shingles long, n_met long, n_common long, "
                           "digest binary, signature binary, shingles binary, rare binary", short=True)


def _index_keys(sets: DataFrame) -> DataFrame:
    """``key`` and ``doc`` for every chunk of a signature with each of its slots left out."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).astype(np.uint64)
            slots = slots.reshape(-1, CHUNKS, CHUNK_SLOTS)
            for out in range(CHUNK_SLOTS):
                left = np.delete(slots, out, axis=2)
                packed = sum(left[:, :, i] << np.uint64(16 * i) for i in range(CHUNK_SLOTS - 1))
                place = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_SLOTS) + np.uint64(out + 1)
                key = mix(mix(packed) + place).astype(np.int64).ravel()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), *[pa.array(np.repeat(batch[c].to_numpy(), CHUNKS))
                                      for c in ("doc", *SIZES)]],
                    ["key", "doc", *SIZES])

    return sets.select("doc", *SIZES, "signature").mapInArrow(
        keys, "key long, doc long, n_shingles long, n_met long, n_common long")


def _shingle_rows(sets: DataFrame, columns: list[str], rare_only: bool = False) -> DataFrame:
    """A row with ``shingle``, ``rare`` (few documents have it) and the given integer columns for each shingle."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, rare, *values in zip(*(batch[c] for c in ("shingles", "rare", *columns))):
                own = np.frombuffer(own.as_buffer(), np.int64)
                rare = np.unpackbits(np.frombuffer(rare.as_buffer(), np.uint8), count=len(own)).astype(bool)
                if rare_only:
                    own, rare = own[rare], rare[rare]
                yield pa.RecordBatch.from_pydict({"shingle": own, "rare": rare} | {
                    c: np.repeat(v.as_py(), len(own)) for c, v in zip(columns, values)})

    return sets.select("shingles", "rare", *columns).mapInArrow(
        explode, ", ".join(["shingle long", "rare boolean", *[f"{c} long" for c in columns]]))


def _may_link(a: str, b: str, shared: str, percent: int) -> Column:
    """Whether two sets can be similar enough if all they share is among their ``shared`` shingles."""
    most = F.least(f"{a}.{shared}", f"{b}.{shared}")
    return 100 * most >= percent * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles") - most)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, SLOTS)
                    for c in ("sig_a", "sig_b"))
            near = (x != y).sum(axis=1) <= MOST_ERRORS
            yield batch.select(["a", "b"]).filter(pa.array(near))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                near.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    def attach(rows: DataFrame, column: str, short: str) -> DataFrame:
        for side in ("a", "b"):
            rows = rows.join(sets.select(F.col("doc").alias(side), F.col(column).alias(f"{short}_{side}")), side)
        return rows

    close = attach(pairs, "signature", "sig").mapInArrow(differ, "a long, b long")
    return attach(close, "shingles", "set").mapInArrow(compare, "a long, b long")


def _pairs_across(keys: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) that share a bucket, lie in different groups so far and may still link."""
    placed = (keys.select("key", "doc", "n_shingles").join(roots, F.col("doc") == F.col("node"), "left")
              .withColumn("root", F.coalesce("root", "doc")).drop("node"))
    mixed = (placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                       F.count(F.lit(1)).alias("n")).filter("low < high").select("key", "n"))
    placed = placed.join(mixed, "key").checkpoint()
    rows = _shingle_rows(sets.join(placed.select("doc", "root").distinct(), "doc"), ["doc", "root"])
    foreign = (rows.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"))
               .filter("low < high").select("shingle"))
    # A document shares with other groups no more than these shingles.
    shared = rows.join(foreign, "shingle").groupBy("doc").agg(
        F.count(F.lit(1)).alias("n_shared"), F.count_if(~F.col("rare")).alias("n_shared_common"))
    placed = placed.join(shared, "doc").filter(100 * F.col("n_shared") >= percent * F.col("n_shingles")).checkpoint()
    may_link = (F.col("x.root") < F.col("y.root")) & _may_link("x", "y", "n_shared", percent)
    both = [F.col("x.doc").alias("a"), F.col("y.doc").alias("b")]
    # All such pairs of a small bucket; of a crowded one those that common shingles may link.
    near = placed.alias("x").join(placed.alias("y"), "key").filter(
        may_link & ((F.col("x.n") <= FEW) | _may_link("x", "y", "n_shared_common", percent))).select(*both)
    crowded = placed.filter(F.col("n") > FEW).select("doc", "root", "n_shared").distinct()
    rare = _shingle_rows(sets.join(crowded, "doc"), ["doc", "root", "n_shingles", "n_shared"], rare_only=True)
    sharing = rare.alias("x").join(rare.alias("y"), "shingle").filter(may_link).select(*both)
    return near.unionByName(sharing).distinct()


def near_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links of at least ``percent`` % shared shingles.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored.  A shingle is five consecutive words, A-Z lower-cased; a shorter text
    is one shingle of all its words.  Two documents link if their sets' intersection
    is at least ``percent`` % of their union.  Null and blank texts have no shingle
    and no link.  Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id that links reach) and ``kept`` (whether that is the document itself).

    Texts with equal sets always meet.  Others are missed if more than
    ``MOST_ERRORS`` of ``SLOTS`` signature slots differ: about one in a million
    pairs at 85 % and one in ten thousand at 80 %, fewer above.
    """
    work_root(docs.sparkSession)
    described = _describe_sets(docs, percent).checkpoint()
    sets = described.filter("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc"),
        *[F.min(c).alias(c) for c in (*SIZES, "signature", "shingles", "rare")]).checkpoint()
    keys = _index_keys(sets)
    # The centre of a bucket is the document with the smallest share of shingles of its own.
    centres = (keys.groupBy("key").agg(
        F.max_by(F.struct("doc", *SIZES), F.struct(F.col("n_common") / F.col("n_shingles"),
                                                   F.col("n_met") / F.col("n_shingles"), -F.col("doc"))).alias("c"),
        F.count(F.lit(1)).alias("n")).filter("n > 1").select("key", "c.*").alias("c"))
    pairs = (keys.alias("k").join(centres, "key")
             .filter((F.col("k.doc") != F.col("c.doc")) & _may_link("k", "c", "n_met", percent))
             .select(F.col("k.doc").alias("a"), F.col("c.doc").alias("b")).distinct())
    links = _confirmed(pairs, sets, percent).checkpoint()
    roots = component_roots(links)
    more = _confirmed(_pairs_across(keys, roots, sets, percent), sets, percent)
    roots = component_roots(links.unionByName(more))
    members = (sets.select("digest", "doc").join(roots, F.col("doc") == F.col("node"), "left")
               .select("digest", F.coalesce("root", "doc").alias("root")))
    component = F.coalesce("root", "doc_id")
    return (described.select("doc_id", "n_shingles", "digest").join(members, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (component == F.col("doc_id")).alias("kept")))


def drop_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, that stay when each group is reduced to one document."""
    dropped = near_groups(docs, percent).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies, linked at 85 % shared shingles."""
    return near_groups(table(spark, data_dir, "documents"), percent=85)
