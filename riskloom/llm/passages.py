"""Remove word passages that a corpus repeats.

Rabin-Karp hashes of every window of a fixed number of words are counted over the
whole corpus; windows found more than once merge into maximal intervals, and the
words inside them are removed.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.repeats import column_slices, map_with_counts
from riskloom.llm.words import window_hashes
from riskloom.session import table

SCHEMA = ("doc_id long, n_words long, n_removed long, "
          "removed array<struct<first: int, last: int>>, text string")


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Drop every word covered by a ``width``-word window that also starts elsewhere.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    All copies of a passage go, the first too, and windows are judged on the input.
    Words are separated by space, tab, line feed, vertical tab, form feed and
    carriage return, and compared unchanged.  Returns one row per document: its
    word count, how many words went, the removed intervals (word numbers from 0,
    both ends included) and the kept words joined by single spaces.  A null or
    blank text has no words; a text shorter than ``width`` words loses none.  Two
    different windows count as equal only if their 64-bit hashes collide.
    """
    def windows(group: pa.Table) -> np.ndarray:
        found = []
        for part in column_slices(group):
            starts, ends, firsts = part.word_spans()
            found.append(window_hashes(part.hashes(starts, ends), firsts, width)[0])
        return np.concatenate(found) if found else np.zeros(0, np.uint64)

    def remove(group: pa.Table, counts: np.ndarray) -> pa.Table:
        words, gone, spans, kept = [], [], [], []
        at = 0
        for text in group["text"]:
            tokens = text.as_buffer().to_pybytes().split()
            n = max(0, len(tokens) - width + 1)
            hits = np.flatnonzero(counts[at: at + n] > 1)
            at += n
            words.append(len(tokens))
            if not len(hits):
                gone.append(0)
                spans.append([])
                kept.append(b" ".join(tokens))
                continue
            breaks = np.flatnonzero(np.diff(hits) > width)
            firsts = hits[np.concatenate(([0], breaks + 1))]
            lasts = hits[np.concatenate((breaks, [len(hits) - 1]))] + width - 1
            stays = np.ones(len(tokens), bool)
            for a, b in zip(firsts, lasts):
                stays[a: b + 1] = False
            gone.append(int(len(tokens) - stays.sum()))
            spans.append([{"first": int(a), "last": int(b)} for a, b in zip(firsts, lasts)])
            kept.append(b" ".join(compress(tokens, stays)))
        return pa.table({
            "doc_id": group["doc_id"].cast(pa.int64()), "n_words": pa.array(words, pa.int64()),
            "n_removed": pa.array(gone, pa.int64()),
            "removed": pa.array(spans, pa.list_(pa.struct({"first": pa.int32(), "last": pa.int32()}))),
            "text": pa.array(kept, pa.binary()).cast(pa.string())})

    return map_with_counts(docs, windows, remove, SCHEMA)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words it loses to repeated passages and a digest of the rest."""
    kept = remove_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"), "removed")
