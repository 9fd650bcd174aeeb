"""Count how often each hashed window of a corpus occurs.

Windows outnumber everything else, so they never become rows.  Documents are
dealt into chunks of a bounded size.  Each chunk sends the sorted distinct hashes
of its windows with their counts, one binary value per range of hashes; each range
adds up what the chunks sent and answers every chunk with the totals.  A window
repeated a million times costs at most one hash per chunk.

Both chunks and ranges grow with the corpus, so a row for each pair of them would
grow with its square.  A chunk therefore splits its hashes into ``2**FAN_BITS`` ranges
at most.  Where more are needed, that many chunks are merged within each range first,
and the merged hashes are split further: rows grow with the corpus, times the steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.words import Texts, slices

CHUNK_BYTES = 8 << 20
RANGE_VALUES = 1 << 20
FAN_BITS = 8
MOST_COUNT = 65_535  # larger counts are given as this

Windows = Callable[[pa.Table], np.ndarray]
SENT = "chunk long, part long, hashes binary, counts binary"
ANSWERED = "chunk long, part long, counts binary"


def _in_order(group: pa.Table) -> pa.Table:
    return group.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers that binary values hold, one after the other."""
    return np.concatenate([np.zeros(0, kind), *[np.frombuffer(x.as_buffer(), kind) for x in column]])


def _parts(values: np.ndarray, counts: np.ndarray, chunk: int, part: int, known: int, bits: int, short: bool) -> pa.Table:
    """Rows to send for sorted hashes whose first ``known`` bits are ``part``: one per value of the next ``bits``."""
    firsts = (np.uint64(part << bits) + np.arange(1, 1 << bits, dtype=np.uint64)) << np.uint64(max(0, 64 - known - bits))
    edges = np.concatenate(([0], np.searchsorted(values, firsts), [len(values)]))
    if short:
        values = (values >> np.uint64(max(0, 32 - known - bits))).astype(np.uint32)
    spans = [(i, a, b) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
    return pa.table({"chunk": pa.array([chunk] * len(spans), pa.int64()),
                     "part": pa.array([(part << bits) + i for i, _, _ in spans], pa.int64()),
                     "hashes": pa.array([values[a:b].tobytes() for _, a, b in spans], pa.binary()),
                     "counts": pa.array([counts[a:b].tobytes() for _, a, b in spans], pa.binary())})


def _added(group: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of all rows, their total counts, and the place among them of every hash sent."""
    values, counts = _joined(group["hashes"], kind), _joined(group["counts"], np.uint16)
    order = np.argsort(values, kind="stable")
    values = values[order]
    new = np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1]))
    totals = np.minimum(np.add.reduceat(counts[order], np.flatnonzero(new), dtype=np.int64), MOST_COUNT)
    where = np.empty(len(values), np.int64)
    where[order] = np.cumsum(new) - 1
    return values[new], totals.astype(np.uint16), where


def _answers(group: pa.Table, totals: np.ndarray) -> pa.Table:
    """Tell every row the totals of its own hashes, which follow each other in ``totals``."""
    ends = np.cumsum([len(x.as_buffer()) // 2 for x in group["counts"]])
    return pa.table({"chunk": group["chunk"], "part": group["part"], "counts": pa.array(
        [totals[a:b].tobytes() for a, b in zip(np.concatenate(([0], ends[:-1])), ends)], pa.binary())})


def _totals(sent: DataFrame, known: int, steps: list[int], fan_bits: int, short: bool) -> DataFrame:
    """For each row of ``sent``, how often the corpus holds each of its hashes."""
    def add(group: pa.Table) -> pa.Table:
        _, totals, where = _added(group, np.uint32 if short else np.uint64)
        return _answers(group, totals[where])

    if not steps:
        return sent.groupBy("part").applyInArrow(add, ANSWERED)

    def merge(group: pa.Table) -> pa.Table:
        values, totals, _ = _added(group, np.uint64)
        return _parts(values, totals, group["over"][0].as_py(), group["part"][0].as_py(), known, steps[0],
                      short and len(steps) == 1)

    def share(group: pa.Table, answers: pa.Table) -> pa.Table:
        return _answers(group, _joined(answers.sort_by("finer")["counts"], np.uint16)[_added(group, np.uint64)[2]])

    grouped = sent.withColumn("over", F.shiftright("chunk", fan_bits)).groupBy("over", "part")
    answers = _totals(grouped.applyInArrow(merge, SENT), known + steps[0], steps[1:], fan_bits, short).select(
        F.col("chunk").alias("over"), F.shiftright("part", steps[0]).alias("part"), F.col("part").alias("finer"), "counts")
    return grouped.cogroup(answers.groupBy("over", "part")).applyInArrow(share, ANSWERED)


def map_with_counts(docs: DataFrame, windows: Windows,
                     consume: Callable[[pa.Table, np.ndarray], pa.Table], schema: str,
                     short: bool = False) -> DataFrame:
    """Apply ``consume`` to chunks of documents, telling it how often each window occurs.

    ``docs`` has ``doc_id`` and ``text``.  ``windows`` turns a table of documents
    into 64-bit hashes, the same on every call; ``consume`` gets the table and, for
    each hash, how many equal ones the corpus holds.  ``short`` sends only 32 bits
    below each final range's own bits: half the shuffle, and about one count in two
    thousand is too high.
    """
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    # A window starts at a word, and a word and its blank take two bytes at least; five is usual.
    bits = max(0, int(size // 5 // RANGE_VALUES).bit_length())
    steps = [min(FAN_BITS, bits - known) for known in range(0, bits, FAN_BITS)] or [0]

    def send(group: pa.Table) -> pa.Table:
        values, counts = np.unique(windows(_in_order(group)), return_counts=True)
        return _parts(values, np.minimum(counts, MOST_COUNT).astype(np.uint16), group["chunk"][0].as_py(), 0, 0,
                      steps[0], short and len(steps) == 1)

    def receive(group: pa.Table, answers: pa.Table) -> pa.Table:
        group = _in_order(group)
        where = np.unique(windows(group), return_inverse=True)[1]
        return consume(group, _joined(answers.sort_by("part")["counts"], np.uint16)[where])

    texts = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))
             .repartition("chunk"))
    answers = _totals(texts.groupBy("chunk").applyInArrow(send, SENT), steps[0], steps[1:], FAN_BITS, short)
    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(receive, schema)


def column_slices(group: pa.Table) -> Iterator[Texts]:
    """The texts of a chunk in slices small enough to hash in memory."""
    text = group["text"]
    return slices(text.combine_chunks() if isinstance(text, pa.ChunkedArray) else text)
