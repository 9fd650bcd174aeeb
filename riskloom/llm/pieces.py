"""Segment texts into the pieces of a SentencePiece vocabulary, best and next best.

All ways to cut a word into pieces form a lattice.  Viterbi scores from the word's
beginning tell exactly how well any prefix can still be cut, so a best-first search
from its end that adds them to what it has cut meets whole segmentations in order of
their score, and never explores more than it must.

Pieces do not cross the beginning of a word, so a text's segmentations are all
combinations of its words'.  Many texts are cut into words together, on their bytes, and
each distinct word is searched once; whatever is needed for every word is an array.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from riskloom.llm.words import BASE, Texts, slices
from riskloom.session import table

SPACE = "▁"
N_BEST = 4
MOST_KNOWN = 150_000
BYTE_COST = 12.0
LONG_WORD = 24  # characters; longer words are searched one by one
TOGETHER = 8192
TEXT_BYTES = 16 << 20  # of texts whose words are searched together
NEAR_BITS = 20

SCHEMA = ("doc_id long, ids array<int>, score double, "
          "alternatives array<struct<score: double, changes: array<struct<first: int, removed: int, ids: array<int>>>>>")


#: Ids and score of a text's best segmentation, then the next best: the score of each and
#: its changes to the ids: position, number of ids replaced, ids put there.
Encoded = tuple[np.ndarray, float, list[tuple[float, list[tuple[int, int, tuple[int, ...]]]]]]


def _word_starts(texts: Texts) -> np.ndarray:
    """Where words begin: a word has the spaces before it, and every byte is in one.

    A line feed or tab, which no piece may hold, is a word too.
    """
    space, alone = texts.data == 32, (texts.data == 9) | (texts.data == 10)
    begins = alone.copy()
    begins[1:] |= alone[:-1] | (space[1:] & ~space[:-1])
    begins[texts.bounds[texts.bounds < len(begins)]] = True
    return np.flatnonzero(begins)


def _key(piece: str) -> int:
    """Hash of a piece, as ``Pieces._segment_together`` finds it letter by letter."""
    return reduce(lambda key, letter: (key + ord(letter) + 1) * BASE % (1 << 64), piece, 0)


class Pieces:
    """A vocabulary with a log-probability for each piece.

    Byte-pair models store no probabilities but the rank of each piece; those are
    taken to follow Zipf's law.  Characters without a piece, and the mark that stands
    for a space where a text itself holds it, are written as bytes.
    """

    def __init__(self, path: str, ranked: bool = True):
        model = SentencePieceProcessor()
        with open(path, "rb") as source:
            model.LoadFromSerializedProto(source.read())
        self.text = [b""] * model.get_piece_size()
        self.byte_ids = [0] * 256
        self.known: dict[str, tuple[int, float]] = {}
        total = math.log(math.log(len(self.text)) + 0.5772)
        for i in range(len(self.text)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.text[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i)):
                if SPACE in piece.lstrip(SPACE) or re.search(r"[\t\n]", piece):
                    raise ValueError(f"a piece crosses words: {piece!r}")
                # Runs of spaces have a rank beyond all others.
                score = max(model.get_score(i), -float(len(self.text))) if ranked else model.get_score(i)
                plain = piece.replace(SPACE, " ")
                self.text[i] = plain.encode()
                self.known[plain] = i, -math.log(1 - score) - total if ranked else score
        self.longest = max(map(len, self.known), default=1)
        self.ways: dict[tuple[str, int], list[tuple[float, tuple[int, ...]]]] = {}
        self.texts = pa.array(self.text, pa.large_binary())
        keys = np.array([_key(piece) for piece in self.known], np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.key_ids, self.key_scores = (np.array(column)[order] for column in zip(*self.known.values()))
        # Most runs of letters are no piece; the first bits of their hash tell that for nearly all.
        self.near = np.zeros(1 << NEAR_BITS, bool)
        self.near[keys >> np.uint64(64 - NEAR_BITS)] = True

    def _edges(self, word: str, end: int) -> Iterator[tuple[int, float, tuple[int, ...]]]:
        """Pieces of ``word`` that end at ``end``: their beginning, score and ids."""
        for begin in range(max(0, end - self.longest), end):
            if found := self.known.get(word[begin:end]):
                yield begin, found[1], found[:1]
        if word[end - 1] not in self.known:
            raw = word[end - 1].encode("utf-8", "surrogatepass")
            yield end - 1, -BYTE_COST * len(raw), tuple(self.byte_ids[b] for b in raw)

    def _forward(self, word: str) -> tuple[list[float], list[float], list[int]]:
        """Best and second-best score of every prefix, and where the best one's last piece begins."""
        known, longest = self.known, self.longest
        best, second, back = [0.0], [-math.inf], [0]
        for end in range(1, len(word) + 1):
            top = next_top = -math.inf
            source = end - 1
            for begin in range(max(0, end - longest), end):
                if found := known.get(word[begin:end]):
                    score = best[begin] + found[1]
                    if score > top:
                        next_top, top, source = max(top, second[begin] + found[1]), score, begin
                    else:
                        next_top = max(next_top, score)
            if word[end - 1] not in known:
                cost = BYTE_COST * len(word[end - 1].encode("utf-8", "surrogatepass"))
                if best[end - 1] - cost > top:
                    next_top, top, source = max(top, second[end - 1] - cost), best[end - 1] - cost, end - 1
                else:
                    next_top = max(next_top, best[end - 1] - cost)
            best.append(top), second.append(next_top), back.append(source)
        return best, second, back

    def _segment(self, word: str) -> tuple[list[int], float, float]:
        """Ids of the best segmentation, its score, and how far the second is below."""
        best, second, back = self._forward(word)
        ids: list[tuple[int, ...]] = []
        end = len(word)
        while end:
            begin = back[end]
            found = self.known.get(word[begin:end])
            ids.append(found[:1] if found else tuple(
                self.byte_ids[b] for b in word[begin:end].encode("utf-8", "surrogatepass")))
            end = begin
        return [i for part in reversed(ids) for i in part], best[-1], best[-1] - second[-1]

    def _segment_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Do the work of ``_segment`` for many short words at once, the longest first.

        Returns whether each word could be done, which it can't with a character that has no
        piece; scores; gaps; and for all ids in order the number of their word, and the id.
        """
        symbols = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + 1
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        firsts = np.cumsum(sizes) - sizes
        best = np.full((int(sizes[0]) + 1, len(words)), -np.inf)
        second, fits = best.copy(), np.ones(len(words), bool)
        # The last piece of each prefix's best segmentation, and where it begins.
        piece, begin = np.zeros(best.shape, np.int32), np.zeros(best.shape, np.int8)
        best[0] = 0
        keys = np.zeros((0, len(words)), np.uint64)
        for end in range(1, len(best)):
            many = np.count_nonzero(sizes >= end)
            # One row for each width, the widest first.
            keys = np.concatenate((keys[:, :many], np.zeros((1, many), np.uint64)))[-self.longest:]
            keys = (keys + symbols[firsts[:many] + end - 1]) * np.uint64(BASE)
            from_ = end - len(keys)
            maybe = np.flatnonzero(self.near[keys >> np.uint64(64 - NEAR_BITS)])
            wanted = keys.ravel()[maybe]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            hit = self.keys[at] == wanted
            ids, scores = np.full(keys.shape, -1, np.int32), np.full(keys.shape, -np.inf)
            ids.ravel()[maybe[hit]], scores.ravel()[maybe[hit]] = self.key_ids[at[hit]], self.key_scores[at[hit]]
            fits[:many] &= ids[-1] >= 0
            total, every = best[from_:end, :many] + scores, np.arange(many)
            top = total.argmax(axis=0)
            best[end, :many], piece[end, :many], begin[end, :many] = total[top, every], ids[top, every], from_ + top
            total[top, every] = second[from_ + top, every] + scores[top, every]
            second[end, :many] = total.max(axis=0)
        found, rows = [], np.flatnonzero(fits)
        left = sizes[rows]
        while len(rows):
            found.append((rows, piece[left, rows]))
            left = begin[left, rows].astype(np.int64)
            rows, left = rows[left > 0], left[left > 0]
        owners, ids = (np.concatenate([f[i] for f in reversed(found)] or [np.zeros(0, np.int64)]) for i in (0, 1))
        score, gaps = best[sizes, np.arange(len(words))], np.zeros(len(words))
        gaps[fits] = score[fits] - second[sizes, np.arange(len(words))][fits]
        return fits, score, gaps, owners, ids

    def segment(self, words: list[str]) -> tuple[pa.LargeListArray, np.ndarray, np.ndarray]:
        """For each word the ids of its best segmentation, the score, and how far the second is below."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        long = int(np.count_nonzero(sizes > LONG_WORD))
        score, gaps = np.zeros(len(words)), np.zeros(len(words))
        owners, ids, single = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [order[:long]]
        for first in range(long, len(words), TOGETHER):
            rows = order[first: first + TOGETHER]
            fits, score[rows], gaps[rows], owner, own = self._segment_together([words[i] for i in rows.tolist()])
            owners.append(rows[owner]), ids.append(own), single.append(rows[~fits])
        for i in np.concatenate(single).tolist():
            own, score[i], gaps[i] = self._segment(words[i])
            owners.append(np.full(len(own), i)), ids.append(np.array(own, np.int32))
        owner = np.concatenate(owners)
        values = np.concatenate(ids)[np.argsort(owner, kind="stable")].astype(np.int32)
        ends = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(words)))))
        return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(values)), score, gaps

    def n_best(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a word, best first: score and ids.

        An entry of the queue is a cut of the word from ``at`` to its end.  Its
        priority is its score plus the best score of the rest, which is exact.
        """
        if (word, n) in self.ways:
            return self.ways[word, n]
        if len(self.ways) >= MOST_KNOWN:
            self.ways.clear()
        best = self._forward(word)[0]
        queue, found = [(-best[-1], len(word), (), 0.0)], []
        while queue and len(found) < n:
            _, at, ids, score = heapq.heappop(queue)
            if not at:
                found.append((score, ids))
                continue
            for begin, cost, piece in self._edges(word, at):
                heapq.heappush(queue, (-(best[begin] + score + cost), begin, piece + ids, score + cost))
        self.ways[word, n] = found
        return found

    def encode(self, texts: list[str], n: int = N_BEST) -> list[Encoded]:
        """The best segmentation of each whole text, and the ``n - 1`` next best."""
        raw = [text.encode("utf-8", "surrogatepass") for text in texts]
        bounds = np.concatenate(([0], np.cumsum([len(r) for r in raw]))).astype(np.int64)
        ids, ends, others = self.encode_together(Texts(slice(0, len(raw)), np.frombuffer(b"".join(raw), np.uint8), bounds), n)
        return [(ids[a:b], *other) for (a, b), other in zip(pairwise(ends.tolist()), others)]

    def encode_together(self, texts: Texts, n: int = N_BEST) -> tuple[np.ndarray, np.ndarray, list[tuple[float, list]]]:
        """As ``encode``, with the ids of all texts in a row, and where each text's begin (plus the total)."""
        starts = _word_starts(texts)
        firsts = np.searchsorted(starts, texts.bounds)
        spans = pa.py_buffer(np.append(starts, len(texts.data)))
        coded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, spans, pa.py_buffer(texts.data)]).dictionary_encode()
        words = [word.decode("utf-8", "surrogatepass") for word in coded.dictionary.to_pylist()]
        known, scores, gaps = self.segment(words)
        numbers = coded.indices.to_numpy()
        cut = known.take(coded.indices)
        ends = cut.offsets.to_numpy()
        scores, gaps = scores[numbers], gaps[numbers]
        others = []
        for first, last in pairwise(firsts.tolist()):
            score = math.fsum(scores[first:last].tolist())
            others.append((score, self._next_best(words, numbers[first:last], gaps[first:last], ends[first:last + 1], score, n)))
        return cut.values.to_numpy(), ends[firsts], others

    def _next_best(self, words: list[str], numbers: np.ndarray, gaps: np.ndarray, ends: np.ndarray,
                   score: float, n: int) -> list[tuple[float, list[tuple[int, int, tuple[int, ...]]]]]:
        """The ``n - 1`` next best segmentations of a text, given the numbers of its words and where their ids end."""
        # Any of the n best changes only words whose own gap is among the n - 1 smallest.
        near = np.arange(len(gaps))
        if n <= len(gaps):
            near = np.flatnonzero(gaps <= np.partition(gaps, n - 2)[n - 2]) if n > 1 else near[:0]
            near = near[np.argsort(gaps[near], kind="stable")][: n - 1]
        ways: list[tuple[float, tuple]] = [(0.0, ())]
        for i in sorted(near[np.isfinite(gaps[near])].tolist()):
            first, *others = self.n_best(words[numbers[i]], n)
            ways = heapq.nsmallest(n, [*ways, *[(lost + first[0] - other[0], (*changes, (i, other[1])))
                                                for lost, changes in ways for other in others]])
        return [(score - lost, [(int(ends[i] - ends[0]), int(ends[i + 1] - ends[i]), new) for i, new in changes])
                for lost, changes in ways[1:]]

    def decoded(self, ids: np.ndarray, ends: np.ndarray) -> Iterator[memoryview]:
        """The texts that were cut into these ids, in UTF-8; ``ends`` tells where each one's begin (plus the total)."""
        found = self.texts.take(pa.array(ids))
        places = np.frombuffer(found.buffers()[1], np.int64)[found.offset:][ends].tolist()
        data = memoryview(found.buffers()[2] or b"")
        return (data[first:last] for first, last in pairwise(places))

    def decode(self, ids: np.ndarray) -> str:
        """The text that was cut into these ids."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")


_loaded: dict[str, Pieces] = {}


def pieces(path: str) -> Pieces:
    """One vocabulary per Python process, so that tasks share it and the next best ways it has found."""
    if path not in _loaded:
        _loaded[path] = Pieces(path)
    return _loaded[path]


def encode_pieces(docs: DataFrame, model_path: str, n: int = N_BEST, read_back: bool = False) -> DataFrame:
    """Piece ids of every document, with the next best segmentations.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``ids``, ``score`` (log-probability) and ``alternatives``: up to
    ``n - 1`` further segmentations, best first, each as its score and the stretches
    of ``ids`` that it replaces.  Equal scores come in a fixed order.  A null or
    empty text has no ids, score 0 and no alternative.  With ``read_back`` the ids are
    decoded again, and ``decoded_sha256`` is the digest of the text they give.
    """
    kind = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct(
        [("first", pa.int32()), ("removed", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pieces(model_path)
        for batch in batches:
            for texts in slices(batch["text"], TEXT_BYTES):
                ids, ends, found = own.encode_together(texts, n)
                others = [[{"score": score, "changes": [dict(zip(("first", "removed", "ids"), c)) for c in changes]}
                           for score, changes in f[1]] for f in found]
                columns = {"doc_id": batch["doc_id"][texts.rows],
                           "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                           "score": pa.array([f[0] for f in found], pa.float64()), "alternatives": pa.array(others, kind)}
                if read_back:
                    columns["decoded_sha256"] = pa.array(
                        [sha256(text).hexdigest() for text in own.decoded(ids, ends)], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"{SCHEMA}, decoded_sha256 string" if read_back else SCHEMA
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and the ``text`` that ``ids`` stand for; null ids give a null text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pieces(model_path)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                texts = [own.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in part["ids"]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def model_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as piece ids, with its next best segmentations and a digest of the text read back from the ids.

    The vocabulary file ranks its pieces but has no probabilities, so these follow from
    the ranks, and the ids are not always those of the model's own encoder.
    """
    return encode_pieces(table(spark, data_dir, "documents"), model_file(tokenizer_dir), read_back=True)
