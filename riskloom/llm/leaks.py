"""Find and remove passages of benchmark items from training documents.

Documents are indexed in shards of about a million words, each by one task and without
a shuffle.  A shard's index answers where any phrase occurs, so the same index serves
every benchmark, also one that is published later: keep it as a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.fm_index import FmIndex
from riskloom.llm.words import slices
from riskloom.session import table, work_root

WINDOW_WORDS = 10
SHARD_WORDS = 1 << 20
BLOCK_BYTES = 16 << 20  # benchmark text that one search looks for

#: Bytes between words: all ASCII characters but letters and digits.
_SEPARATOR = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

SHARD_SCHEMA = ("doc_ids array<long>, firsts array<long>, vocabulary binary, index binary, covered binary, "
                "met array<struct<doc: int, item: string>>")
_SHARD_TYPES = pa.schema([
    ("doc_ids", pa.list_(pa.int64())), ("firsts", pa.list_(pa.int64())), ("vocabulary", pa.binary()),
    ("index", pa.binary()), ("covered", pa.binary()),
    ("met", pa.list_(pa.struct([("doc", pa.int32()), ("item", pa.string())])))])


def _words(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For some texts at a time: their rows, all their words hashed, and the number of words in each."""
    for part in slices(texts):
        starts, ends, firsts = part.word_spans(_SEPARATOR)
        yield part.rows, part.hashes(starts, ends, lower=True), np.diff(firsts)


def index_documents(docs: DataFrame) -> DataFrame:
    """An index for every shard of documents (``doc_id``, ``text``), one row each."""
    def shard(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, words, sizes = (np.concatenate(column) for column in zip(*parts))
        vocabulary, numbers = np.unique(words, return_inverse=True)
        firsts = np.concatenate(([0], np.cumsum(sizes)))
        return pa.RecordBatch.from_pylist([{
            "doc_ids": ids, "firsts": firsts, "vocabulary": vocabulary.tobytes(),
            "index": FmIndex.of(numbers + 1, firsts).to_bytes(),
            "covered": np.zeros((len(words) + len(firsts)) // 8 + 1, np.uint8).tobytes(), "met": []}], _SHARD_TYPES)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for rows, words, sizes in _words(batch["text"]):
                parts.append((ids[rows], words, sizes))
                size += len(words)
                if size >= SHARD_WORDS:
                    yield shard(parts)
                    parts, size = [], 0
        if parts:
            yield shard(parts)

    return docs.filter("doc_id is not null").select("doc_id", "text").mapInArrow(build, SHARD_SCHEMA)


class Phrases:
    """All windows of some items, as numbers of the words that occur in them."""

    def __init__(self, items: pa.Table, width: int):
        found = list(_words(items["text"].combine_chunks()))
        words, sizes = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.uint64)]) for i in (1, 2))
        self.vocabulary, self.words = np.unique(words, return_inverse=True)
        windows = np.where(sizes > 0, np.maximum(1, sizes.astype(np.int64) - width + 1), 0)
        self.owner = np.repeat(np.arange(len(sizes)), windows)
        within = np.arange(len(self.owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        ends = np.cumsum(sizes, dtype=np.int64)
        self.starts = (ends - sizes.astype(np.int64))[self.owner] + within
        self.ends = np.minimum(self.starts + width, ends[self.owner])
        self.items = np.array(items["item_id"].to_pylist(), object)

    def search(self, row: dict) -> dict:
        """A shard's row with the occurrences of these phrases added."""
        known = np.frombuffer(row["vocabulary"], np.uint64)
        if not len(known):
            return row
        at = np.minimum(np.searchsorted(known, self.vocabulary), len(known) - 1)
        numbers = np.where(known[at] == self.vocabulary, at + 1, 0)
        phrase, places = FmIndex.from_bytes(row["index"]).find(numbers[self.words], self.starts, self.ends)
        if not len(places):
            return row
        covered = np.unpackbits(np.frombuffer(row["covered"], np.uint8))
        change = np.zeros(len(covered) + 1, np.int64)
        np.add.at(change, places, 1)
        np.add.at(change, places + (self.ends - self.starts)[phrase], -1)
        firsts = np.array(row["firsts"])
        doc = np.searchsorted(firsts + np.arange(len(firsts)), places, "right") - 1
        pairs = np.unique(np.stack((doc, self.owner[phrase])), axis=1)
        named = [{"doc": d, "item": self.items[i]} for d, i in pairs.T.tolist() if self.items[i] is not None]
        return row | {"covered": np.packbits(covered | (np.cumsum(change[:-1]) > 0)).tobytes(), "met": row["met"] + named}


def search_shards(shards: DataFrame, items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Mark in the shards where windows of ``items`` (``item_id``, ``text``) occur.

    Items are looked for in blocks of a bounded size, so a benchmark may be of any size.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text is not null")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    for block in range(blocks):
        own = Phrases(items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow(), width)

        def search(batches: Iterator[pa.RecordBatch], own: Phrases = own) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield pa.RecordBatch.from_pylist([own.search(batch.slice(i, 1).to_pylist()[0])], _SHARD_TYPES)

        shards = shards.mapInArrow(search, SHARD_SCHEMA)
        if blocks > 1:
            work_root(shards.sparkSession)
            shards = shards.checkpoint()
    return shards


def _describe(row: dict) -> pa.RecordBatch:
    """Words, leaked stretches and met items of each document of a shard."""
    firsts = np.array(row["firsts"])
    breaks = firsts + np.arange(len(firsts))
    covered = np.unpackbits(np.frombuffer(row["covered"], np.uint8)).astype(np.int8)
    edges = np.flatnonzero(np.diff(covered, prepend=0, append=0)).reshape(-1, 2)
    owner = np.searchsorted(breaks, edges[:, 0], "right") - 1
    edges -= breaks[owner][:, None] + 1
    spans = pa.StructArray.from_arrays([pa.array(edges[:, i].astype(np.int32)) for i in (0, 1)], ["first", "end"])
    met = sorted({(m["doc"], m["item"]) for m in row["met"]})
    numbers = np.arange(len(firsts))
    return pa.RecordBatch.from_arrays([
        pa.array(row["doc_ids"], pa.int64()), pa.array(np.diff(firsts)),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, numbers).astype(np.int32)), spans),
        pa.ListArray.from_arrays(pa.array(np.searchsorted([doc for doc, _ in met], numbers).astype(np.int32)),
                                 pa.array([item for _, item in met], pa.string()))], ["doc_id", "n_words", "leaks", "items"])


def find_leaks(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """What each document shares with benchmark items.

    A word is a run of letters, digits and characters beyond ASCII, A-Z lower-cased.  An
    item leaks into a document that holds any ``width`` consecutive words of it, or all
    of its words if they are fewer.  ``docs`` needs ``doc_id`` and ``text``, ``items``
    needs ``item_id`` and ``text``; other columns are ignored.  Returns for every row
    of ``docs`` whose id is not null: ``doc_id``, ``n_words``, ``leaks`` (the stretches
    of leaked words, merged: number of the first one, and of the one after the last) and
    ``items`` (the ids of leaked items as strings, in order, each once; items without an
    id leak but are not named).  Null and blank texts have no words.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield _describe(batch.slice(i, 1).to_pylist()[0])

    return search_shards(index_documents(docs), items, width).mapInArrow(
        describe, "doc_id long, n_words long, leaks array<struct<first: int, end: int>>, items array<string>")


def drop_leaks(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs``, all columns, with the leaked stretches that :func:`find_leaks` found cut out of ``text``.

    ``doc_id`` must be unique.  What stands between the words of a stretch goes too.
    """
    @F.pandas_udf("string")
    def cut(text: pd.Series, leaks: pd.Series) -> pd.Series:
        def one(text: str, leaks) -> str:
            if text is None or leaks is None or not len(leaks):
                return text
            part = next(slices(pa.array([text])))
            starts, ends, _ = part.word_spans(_SEPARATOR)
            keep = np.ones(len(part.data), bool)
            for leak in leaks:
                keep[starts[leak["first"]]: ends[leak["end"] - 1]] = False
            return part.data[keep].tobytes().decode()

        return pd.Series([one(*row) for row in zip(text, leaks)], dtype=object)

    joined = docs.alias("d").join(found.alias("f"), F.col("d.doc_id") == F.col("f.doc_id"), "left")
    return joined.select(*[cut("d.text", "f.leaks").alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, those leaked from benchmark items, and which items."""
    found = find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    hit = F.aggregate("leaks", F.lit(0).cast("long"), lambda n, leak: n + leak["end"] - leak["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
