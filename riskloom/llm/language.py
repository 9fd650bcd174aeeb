"""Tell the language of a text with one character model per language.

The models are interpolated Kneser-Ney n-gram models over the characters of words.
Contexts stop at word borders, so a word's probability doesn't depend on its
neighbours and each distinct word is scored once per process.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.words import run_hashes
from riskloom.session import table

UNKNOWN = "und"
ORDER = 5
DISCOUNT = 0.75
ALPHABET = 5000  # characters that a language may yet show, for those it never did
DOCS_PER_LANGUAGE = 1000
MOST_KNOWN = 500_000
STEP = 256  # texts scored together

_WORD = re.compile(r"[^\W\d_]+")


def _letters(text: str | None) -> list[str]:
    """Runs of letters in lower case; signs such as a raised 2 are no letters."""
    words = _WORD.findall((text or "").lower())
    return words if all(map(str.isalpha, words)) else [w for w in words if any(map(str.isalpha, w))]


def _symbols(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each between two border marks, and where each begins (plus the total)."""
    text = "".join(f"\x01{word}\x02" for word in words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64), np.concatenate(([0], np.cumsum(lengths)))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted hash in sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModels:
    """Per order: sorted hashes of n-grams and of contexts, with one column of values per language."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    scale: float = 1.0
    most_entropy: float = np.inf

    def probabilities(self, symbols: np.ndarray, ends: np.ndarray, room: np.ndarray, order: int) -> np.ndarray:
        """Probability of the symbol before each end, given up to ``order - 1`` before it.

        ``room`` is the number of symbols of the word up to that end.
        """
        found = np.ones((len(ends), len(self.languages)))
        open_rows = np.arange(len(ends))
        for n in range(order, 0, -1):
            ready = room[open_rows] >= n
            rows = open_rows[ready]
            keys, values = self.grams[n - 1]
            at, hit = _find(keys, run_hashes(symbols, ends[rows] - n, ends[rows]))
            found[rows[hit]] *= values[at[hit]]
            missed = rows[~hit]
            keys, weights = self.contexts[n - 1]
            at, hit = _find(keys, run_hashes(symbols, ends[missed] - n, ends[missed] - 1))
            found[missed[hit]] *= weights[at[hit]]
            open_rows = np.concatenate((open_rows[~ready], missed))
        found[open_rows] /= ALPHABET
        return found

    def word_costs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits that each language needs for each word, and the word's number of symbols."""
        symbols, firsts = _symbols(words)
        begins = np.repeat(firsts[:-1], np.diff(firsts))
        ends = np.arange(1, len(symbols) + 1)
        inner = ends - begins > 1
        bits = np.zeros((len(symbols), len(self.languages)))
        bits[inner] = -np.log2(self.probabilities(symbols, ends[inner], (ends - begins)[inner], ORDER))
        return np.add.reduceat(bits, firsts[:-1], axis=0), np.diff(firsts) - 1


def fit_models(counts: dict[str, dict[str, int]]) -> LanguageModels:
    """Models from the word counts of each language."""
    models = LanguageModels(sorted(counts))
    words = sorted(set().union(*counts.values()))
    symbols, firsts = _symbols(words)
    begins = np.repeat(firsts[:-1], np.diff(firsts))
    ends = np.arange(1, len(symbols) + 1)
    room = ends - begins
    seen = np.array([[counts[lang].get(w, 0) for lang in models.languages] for w in words], float)
    per_end = np.repeat(seen, np.diff(firsts), axis=0)
    tables = []
    for n in range(ORDER, 0, -1):
        # The longest n-grams and those at a word's beginning count as often as they
        # occur, the others once for each different symbol before them.
        use = np.flatnonzero((room >= n) & (room > 1) & ((room == n) | (n == ORDER)))
        key, value, end = run_hashes(symbols, ends[use] - n, ends[use]), per_end[use], ends[use]
        if n < ORDER:
            longer, longer_ends = tables[-1][1] > 0, tables[-1][2]
            key = np.concatenate((key, run_hashes(symbols, longer_ends - n, longer_ends)))
            value, end = np.concatenate((value, longer)), np.concatenate((end, longer_ends))
        keys, first, where = np.unique(key, return_index=True, return_inverse=True)
        total = np.stack([np.bincount(where, column, len(keys)) for column in value.T], axis=1)
        tables.append((keys, total, end[first]))
    for n, (keys, count, end) in enumerate(reversed(tables), 1):
        contexts, where = np.unique(run_hashes(symbols, end - n, end - 1), return_inverse=True)
        sums = np.stack([np.bincount(where, c, len(contexts)) for c in count.T], axis=1)
        kinds = np.stack([np.bincount(where, c > 0, len(contexts)) for c in count.T], axis=1)
        weight = np.where(sums > 0, DISCOUNT * kinds / np.maximum(sums, 1), 1.0)
        lower = models.probabilities(symbols, end, np.full(len(end), n), n - 1) if n > 1 else 1 / ALPHABET
        own = np.maximum(count - DISCOUNT, 0) / np.maximum(sums[where], 1)
        models.grams.append((keys, own + weight[where] * lower))
        models.contexts.append((contexts, weight))
    return models


def _calibrate(models: LanguageModels, texts: list[tuple[str, str]]) -> None:
    """Set the scale of the scores and the entropy above which a text is in no known language."""
    rows = [(cost, lang) for lang, text in texts if (cost := _text_entropy(models, text)) is not None]
    if not rows:
        return
    entropy = np.array([cost for cost, _ in rows])
    right = np.array([models.languages.index(lang) for _, lang in rows])
    least = entropy.min(axis=1)
    models.most_entropy = float(np.quantile(least, 0.99) * 1.1)

    def loss(scale: float) -> float:
        return float(-np.log(_shares(entropy, scale)[np.arange(len(right)), right] + 1e-9).mean())

    models.scale = min((2.0 ** k for k in range(-2, 7)), key=loss)


def _text_entropy(models: LanguageModels, text: str) -> np.ndarray | None:
    words = _letters(text)
    if not words:
        return None
    bits, sizes = models.word_costs(words)
    return bits.sum(axis=0) / sizes.sum()


def _shares(entropy: np.ndarray, scale: float) -> np.ndarray:
    weight = np.exp2(-scale * (entropy - entropy.min(axis=1, keepdims=True)))
    return weight / weight.sum(axis=1, keepdims=True)


def train(docs: DataFrame, most_docs: int = DOCS_PER_LANGUAGE) -> LanguageModels:
    """Models for the values of ``lang`` in ``docs``, from ``text`` alone.

    Each language learns from about ``most_docs`` different texts, those that hash
    lowest, or all if there are fewer; their distinct words and counts are gathered.
    Every tenth of these texts is kept back to calibrate scores and rejection.
    """
    usable = docs.filter("lang is not null and text is not null").select("lang", "text").withColumn(
        "_order", F.xxhash64("text"))
    # Copies of one text count once, here and in the sample, so that they cannot crowd out others.
    cuts = usable.groupBy("lang").agg(F.count_distinct("_order").alias("n")).collect()
    # A hash is uniform, so a share of its range holds about that share of the different texts.
    chosen = None
    for row in cuts:
        top = -(1 << 63) + min((1 << 64) - 1, int((1 << 64) * min(1.0, most_docs / row.n)))
        mine = (F.col("lang") == row.lang) & (F.col("_order") <= top)
        chosen = mine if chosen is None else chosen | mine
    if chosen is None:
        return LanguageModels([])
    sample = usable.filter(chosen).dropDuplicates(["lang", "_order"]).withColumn("held", F.pmod("_order", F.lit(10)) == 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang, word) for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist())
                    for word in _letters(text)]
            yield pa.RecordBatch.from_pydict({"lang": pa.array([r[0] for r in rows], pa.string()),
                                              "word": pa.array([r[1] for r in rows], pa.string())})

    counts: dict[str, dict[str, int]] = {row.lang: {} for row in cuts}
    for lang, word, n in (sample.filter("not held").select("lang", "text").mapInArrow(count, "lang string, word string")
                          .groupBy("lang", "word").count().toPandas().itertuples(index=False)):
        counts[lang][word] = n
    models = fit_models(counts)
    _calibrate(models, [(r.lang, r.text) for r in sample.filter("held").orderBy("lang", "_order").collect()])
    return models


class _WordCosts:
    """What each distinct word costs in each language, computed when first met."""

    def __init__(self, models: LanguageModels):
        self.models = models
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.bits, self.sizes = np.zeros((1024, len(self.models.languages))), np.zeros(1024, np.int64)

    def entropies(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text in each language, and which texts have any."""
        if len(self.place) > MOST_KNOWN:
            self.forget()
        new = list(set().union(*texts).difference(self.place))
        if new and self.models.languages:
            first = len(self.place)
            last = first + len(new)
            self.place.update(zip(new, range(first, last)))
            if last > len(self.sizes):
                self.bits = np.concatenate((self.bits[:first], np.zeros((2 * last - first, self.bits.shape[1]))))
                self.sizes = np.concatenate((self.sizes[:first], np.zeros(2 * last - first, np.int64)))
            self.bits[first:last], self.sizes[first:last] = self.models.word_costs(new)
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        some = (counts > 0) & bool(self.models.languages)
        entropy = np.zeros((len(texts), len(self.models.languages)))
        if some.any():
            at = np.fromiter((self.place[word] for words in texts for word in words), np.int64, counts.sum())
            begins = (np.cumsum(counts) - counts)[some]
            entropy[some] = (np.add.reduceat(self.bits[at], begins, axis=0)
                             / np.add.reduceat(self.sizes[at], begins)[:, None])
        return entropy, some


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` for every row of ``docs``.

    Reads only ``text``.  The language is the one whose model needs the fewest bits
    per character over the whole text; ties go to the first by name.  ``score``
    (0 to 1) is how much of the calibrated weight it has.  ``accepted`` is false if
    even the best model fits worse than nearly all texts it was calibrated on, as
    for a language never learned.  A null text or one without letters, and any text
    if nothing was learned, is ``und`` with score 0 and not accepted.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = _WordCosts(models)
        for batch in batches:
            for first in range(0, len(batch), STEP):
                part = batch.slice(first, STEP)
                entropy, some = costs.entropies([_letters(text.as_py()) for text in part["text"]])
                names, scores = np.full(len(some), UNKNOWN, object), np.zeros(len(some))
                accepted = np.zeros(len(some), bool)
                if some.any():
                    best = entropy[some].argmin(axis=1)
                    names[some] = np.array(models.languages, object)[best]
                    scores[some] = _shares(entropy[some], models.scale).max(axis=1)
                    accepted[some] = entropy[some].min(axis=1) <= models.most_entropy
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(names, pa.string()), pa.array(scores), pa.array(accepted)],
                    ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them.

    A document is held out if the CRC-32 of its id, as text, is divisible by 5.
    """
    docs = table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    models = train(docs.filter(~fold))
    return identify(docs, models).select("doc_id", fold.alias("held_out"), "lang_pred", "score", "accepted")
