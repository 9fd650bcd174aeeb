"""Tell well-written documents from junk by statistics of their text.

Two fixed rules reject very short and very repetitive documents.  The rest is
judged by boosted trees over document statistics, fitted to labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.sampling import hash_sample
from riskloom.llm.words import Texts, mix, occurs_twice, slices, window_hashes
from riskloom.operators import boosting
from riskloom.session import table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_marks"]
SYMBOLS = b"#*$%&|<>"
SHOUTS = b"!?"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The model's inputs, and how the quality score may move as each of them grows:
# 1 never down, -1 never up, 0 freely.
FEATURES = {"log_words": 0, "word_length": 0, "symbols_per_word": -1, "repeated_share": -1,
            "dup_line_share": -1, "words_per_line": 0, "upper_share": -1, "shouts_per_word": -1}


def _flags(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


_SYMBOL, _SHOUT = _flags(SYMBOLS), _flags(SHOUTS)
_UPPER = _flags(bytes(range(65, 91)))
# Bytes that begin a character of a word: neither blanks nor continuation bytes.
_LETTER = ~_flags(bytes([9, 10, 11, 12, 13, 32, *range(0x80, 0xC0)]))


def text_counts(texts: Texts) -> np.ndarray:
    """The counts named in ``COUNTS`` for each text, one row each."""
    starts, ends, firsts = texts.word_spans()
    n_words = np.diff(firsts)
    windows, window_firsts = window_hashes(texts.hashes(starts, ends), firsts, 3)
    owner = np.repeat(np.arange(len(n_words), dtype=np.uint64), np.diff(window_firsts))
    hits = np.flatnonzero(occurs_twice(windows ^ mix(owner + np.uint64(1))))
    # Windows of a text begin at its first words, so a window's first word is known.
    begin = hits + (firsts[:-1] - window_firsts[:-1])[owner[hits].astype(np.int64)]
    covered = np.zeros(len(starts) + 1, bool)
    for step in range(3):
        covered[begin + step] = True
    total = np.concatenate(([0], np.cumsum(covered)))
    line_starts, line_ends, line_owner = texts.line_spans()
    lines = texts.hashes(line_starts, line_ends) ^ mix(line_owner.astype(np.uint64) + np.uint64(1))
    again = occurs_twice(lines, after_first=True)
    count = len(n_words)
    return np.stack([
        n_words, texts.text_sums(_LETTER[texts.data]), texts.text_sums(_SYMBOL[texts.data]),
        np.bincount(line_owner[again], minlength=count), total[firsts[1:]] - total[firsts[:-1]],
        np.bincount(line_owner, minlength=count), texts.text_sums(_UPPER[texts.data]),
        texts.text_sums(_SHOUT[texts.data])], axis=1).astype(np.int64)


def _features(counts: np.ndarray) -> np.ndarray:
    words, chars, symbols, dup_lines, repeated, lines, upper, shouts = counts.T.astype(float)
    some, some_lines = np.maximum(words, 1), np.maximum(lines, 1)
    return np.stack([np.log1p(words), chars / some, symbols / some, repeated / some,
                     dup_lines / some_lines, words / some_lines, upper / np.maximum(chars, 1),
                     shouts / some], axis=1)


def with_text_counts(docs: DataFrame, key: str) -> DataFrame:
    """``key`` and the counts of ``text`` for every row of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                found = text_counts(part)
                yield pa.RecordBatch.from_arrays(
                    [batch[key].slice(part.rows.start, len(found)), *map(pa.array, found.T)], [key, *COUNTS])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(
        count, ", ".join([f"`{key}` {kind}", *[f"{c} long" for c in COUNTS]]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000,
                      lost_good: float = 0.01) -> tuple[boosting.Trees, float] | None:
    """Trees for the probability of label 1, and the cut-off below which a document goes.

    Learns from about ``most_rows`` labelled documents, those whose ids hash lowest,
    which is what bounds the rows sent to one process.  Every fifth of them
    is held out of a first fit to set the cut-off, so that about ``lost_good`` of
    the good documents fall below it.  Returns None if the labels lack one class.
    """
    usable = (labels.filter("doc_id is not null and quality is not null")
              .select("doc_id", F.col("quality").cast("int").alias("quality")))
    chosen = hash_sample(usable, "doc_id", most_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = (with_text_counts(sample.select(F.struct("doc_id", "quality").alias("row"), "text"), "row")
            .select("row.doc_id", "row.quality", *COUNTS).toPandas()
            .sort_values(["doc_id", "quality", *COUNTS]))
    x, y = _features(rows[COUNTS].to_numpy()), (rows["quality"].to_numpy() == 1).astype(float)
    if len(np.unique(y)) < 2:
        return None
    signs = list(FEATURES.values())
    held = np.arange(len(y)) % 5 == 0
    cut = 0.5
    if len(np.unique(y[~held])) == 2 and y[held].any():
        good = boosting.fit(x[~held], y[~held], signs=signs).probability(x[held & (y == 1)])
        cut = min(0.5, float(np.quantile(good, lost_good)))
    return boosting.fit(x, y, signs=signs), cut


Model = tuple[boosting.Trees, float] | None


def _verdicts(counts: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
    """Whether each text fails the fixed rules, its score by the model, and whether it stays."""
    failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
    if model is None:
        return failed, None, ~failed
    score = model[0].probability(_features(counts))
    return failed, score, ~failed & (score >= model[1])


def judge_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """Statistics and verdict for every document.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``quality``
    (1 good, 0 junk).  Returns ``doc_id``, the counts in ``COUNTS``, ``base_failed``
    (fewer than 50 words, or more than half of them in repeated three-word
    windows), ``quality_score`` (the model's probability that the document is good,
    null without a model) and ``kept``.  A null or blank text counts zero everywhere
    and fails.  Repeated rows are judged alike.  Without labels of both classes the
    fixed rules alone decide.
    """
    model = fit_quality_model(docs, labels, most_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed, quality, kept = _verdicts(np.stack([batch[c].to_numpy() for c in COUNTS], axis=1), model)
            quality = pa.nulls(len(batch), pa.float64()) if quality is None else pa.array(quality)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(failed), quality, pa.array(kept)],
                                             [*batch.schema.names, "base_failed", "quality_score", "kept"])

    counted = with_text_counts(docs, "doc_id")
    return counted.mapInArrow(score, ", ".join(
        [f"{f.name} {f.dataType.simpleString()}" for f in counted.schema]
        + ["base_failed boolean", "quality_score double", "kept boolean"]))


def drop_junk(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """The rows of ``docs``, all columns, that ``judge_quality`` keeps."""
    model = fit_quality_model(docs, labels, most_rows)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [text_counts(part) for part in slices(batch["text"])]
            if counts:
                yield batch.filter(pa.array(_verdicts(np.concatenate(counts), model)[2]))

    return docs.mapInArrow(keep, docs.schema)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict on every document."""
    return judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
