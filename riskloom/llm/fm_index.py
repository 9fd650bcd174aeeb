"""An index over a sequence of numbers that finds every occurrence of a phrase.

The sequence's suffixes are sorted, and of each only the number before it is kept, in a
wavelet matrix: one row of bits per binary digit, with running counts.  It tells how
often a number occurs among the first ones.  That is enough to narrow down, from a
phrase's last number to its first, which suffixes begin with the phrase.  Where those lie is
known for every ``RATE``-th position; from others one steps back until one is met.
"""

from __future__ import annotations

import io

import numpy as np

RATE = 16


def _places_in_order(keys: np.ndarray) -> np.ndarray:
    """Positions of the keys from the smallest to the largest, equal ones in order."""
    bits = int(len(keys)).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits < 64:
        # Sorting values that carry their own position is several times faster.
        return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)
    return np.argsort(keys, kind="stable")


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Where each suffix begins, in sorted order.

    Of any two suffixes one must meet a number that occurs only once before both end;
    unique separators, the last one at the end, see to that.
    """
    order = _places_in_order(symbols)
    ranks, slots, known = np.empty(len(symbols), np.int64), np.arange(len(symbols)), 0
    keys = symbols[order]
    while True:
        # Suffixes that are equal so far share the rank of the first of them.
        new = np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]))
        firsts = np.flatnonzero(new)
        ranks[order[slots]] = np.repeat(slots[firsts], np.diff(np.append(firsts, len(keys))))
        alone = new & np.append(new[1:], True)
        slots = slots[~alone]
        if not len(slots):
            return order
        known = 2 * known or 1
        places = order[slots]
        keys = ranks[places] * len(symbols) + ranks[places + known]
        sorted_keys = _places_in_order(keys)
        order[slots], keys = places[sorted_keys], keys[sorted_keys]


class WaveletMatrix:
    """Numbers below ``2**levels`` that can be counted in any first part of a sequence."""

    def __init__(self, bits: np.ndarray, ones: np.ndarray, zeros: np.ndarray):
        self.bits, self.ones, self.zeros = bits, ones, zeros

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(values.max(initial=0)).bit_length())
        bits = np.zeros((levels, len(values) // 64 + 1), np.uint64)
        zeros = np.zeros(levels, np.int64)
        for level in range(levels):
            one = (values >> (levels - 1 - level) & 1).astype(bool)
            packed = np.packbits(one, bitorder="little")
            bits[level].view(np.uint8)[: len(packed)] = packed
            values = np.concatenate((values[~one], values[one]))
            zeros[level] = len(one) - np.count_nonzero(one)
        counts = np.bitwise_count(bits).cumsum(axis=1, dtype=np.int32)
        return cls(bits, np.concatenate((np.zeros((levels, 1), np.int32), counts[:, :-1]), axis=1), zeros)

    def _ones_before(self, level: int, ends: np.ndarray) -> np.ndarray:
        word, rest = ends >> 6, (ends & 63).astype(np.uint64)
        below = self.bits[level][word] & ((np.uint64(1) << rest) - np.uint64(1))
        return self.ones[level][word] + np.bitwise_count(below).astype(np.int64)

    def count(self, values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each value occurs before its places in each row of ``ends``."""
        at = np.concatenate((np.zeros((1, len(values)), np.int64), ends))
        for level, zeros in enumerate(self.zeros):
            ones = self._ones_before(level, at)
            at = np.where(values >> (len(self.zeros) - 1 - level) & 1, zeros + ones, at - ones)
        return at[1:] - at[0]

    def at(self, places: np.ndarray) -> np.ndarray:
        """The values at some places."""
        values = np.zeros(len(places), np.int64)
        for level, zeros in enumerate(self.zeros):
            ones = self._ones_before(level, places)
            one = self.bits[level][places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1) > 0
            values = 2 * values + one
            places = np.where(one, zeros + ones, places - ones)
        return values


class FmIndex:
    """Occurrences of phrases in several sequences of positive numbers.

    Positions count the numbers of all sequences, with one place before each sequence
    and one at the end.
    """

    def __init__(self, before: WaveletMatrix, starts: np.ndarray, sampled: np.ndarray, places: np.ndarray):
        self.before, self.starts, self.sampled, self.places = before, starts, sampled, places

    @classmethod
    def of(cls, values: np.ndarray, firsts: np.ndarray) -> FmIndex:
        """Index ``values``; ``firsts`` holds where each sequence begins, and the total."""
        breaks = firsts + np.arange(len(firsts))
        symbols = np.zeros(len(values) + len(firsts), np.int64)
        word = np.ones(len(symbols), bool)
        word[breaks] = False
        symbols[word] = values
        order = suffix_order(np.where(word, symbols + len(firsts), np.cumsum(~word) - 1))
        # One cannot step back over a break, so the positions after breaks are known too.
        sampled = np.flatnonzero((order % RATE == 0) | ~word[order - 1])
        return cls(WaveletMatrix.of(symbols[order - 1]), np.concatenate(([0], np.cumsum(np.bincount(symbols)))),
                   sampled.astype(np.int32), order[sampled].astype(np.int32))

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, bits=self.before.bits, ones=self.before.ones, zeros=self.before.zeros, starts=self.starts,
                 sampled=self.sampled, places=self.places)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> FmIndex:
        own = np.load(io.BytesIO(data))
        return cls(WaveletMatrix(own["bits"], own["ones"], own["zeros"]), own["starts"], own["sampled"], own["places"])

    def find(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of the phrases ``values[start:end]``: the number of the phrase, and the position.

        Phrases hold numbers of the sequences, or 0 for any that occurs nowhere.
        """
        unknown = np.cumsum(np.append(0, values == 0))
        phrase = np.flatnonzero(unknown[ends] == unknown[starts])
        rows = np.zeros((2, len(phrase)), np.int64)
        rows[1] = self.starts[-1]
        for step in range(1, int((ends - starts).max(initial=0)) + 1):
            on = np.flatnonzero(ends[phrase] - step >= starts[phrase])
            value = values[ends[phrase[on]] - step]
            rows[:, on] = self.starts[value] + self.before.count(value, rows[:, on])
            left = rows[0] < rows[1]
            phrase, rows = phrase[left], rows[:, left]
        counts = rows[1] - rows[0]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(phrase, counts), self._positions(np.repeat(rows[0], counts) + within)

    def _positions(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of some rows begin."""
        rows, owner = np.unique(rows, return_inverse=True)
        found, open_ = np.zeros(len(rows), np.int64), np.arange(len(rows))
        steps = 0
        while len(open_):
            at = np.minimum(np.searchsorted(self.sampled, rows), len(self.sampled) - 1)
            known = self.sampled[at] == rows
            found[open_[known]] = self.places[at[known]] + steps
            rows, open_, steps = rows[~known], open_[~known], steps + 1
            value = self.before.at(rows)
            rows = self.starts[value] + self.before.count(value, rows[None])[0]
        return found[owner]
