"""Vectorised word and line hashing over the UTF-8 bytes of many texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  All six are single bytes in UTF-8, so words are found
on the bytes, without building a Python string for each of them.

A run of symbols is hashed as a polynomial modulo 2**64 with an odd base.  The
hash of every run comes from one prefix sum: the difference of two prefix values
is the run's polynomial times a power of the base, which its inverse removes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK = 1 << 14
SLICE_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(factor: int) -> np.ndarray:
    """The first ``BLOCK`` powers of a factor, modulo 2**64."""
    steps = np.full(BLOCK, factor, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _block_powers(factor: int, blocks: int) -> np.ndarray:
    """The power of a factor at which each block of ``BLOCK`` positions begins."""
    steps = np.full(blocks, pow(factor, BLOCK, 1 << 64), np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def run_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``symbols[start:end]`` for each pair of positions.

    Powers are put together from two short tables, so that a long text needs no more
    memory for them than a short one.
    """
    blocks = len(symbols) // BLOCK + 1
    prefix = np.zeros(len(symbols) + 1, np.uint64)
    for first, power in zip(range(0, len(symbols), BLOCK), _block_powers(BASE, blocks)):
        part = symbols[first: first + BLOCK]
        np.multiply(part, _powers(BASE)[: len(part)] * power, out=prefix[first + 1: first + 1 + len(part)])
    np.cumsum(prefix, out=prefix)
    inverse = _powers(INVERSE)[starts % BLOCK] * _block_powers(INVERSE, blocks)[starts // BLOCK]
    return mix((prefix[ends] - prefix[starts]) * inverse + (ends - starts).astype(np.uint64))


def occurs_twice(values: np.ndarray, after_first: bool = False) -> np.ndarray:
    """Whether each value has an equal one anywhere, or with ``after_first`` an equal one before it."""
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    found = np.zeros(len(values), bool)
    found[order[1:][same]] = True
    if not after_first:
        found[order[:-1][same]] = True
    return found


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Texts:
    """Consecutive texts of a column: their bytes, and where each text begins and ends."""

    rows: slice
    data: np.ndarray
    bounds: np.ndarray

    def word_spans(self, blank: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and for each text the index of its first word (plus the total).

        ``blank`` tells for each byte value whether it separates words.
        """
        full = ~blank[self.data]
        edge = np.zeros(len(full) + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate(([False], full))
        after = np.concatenate((full, [False]))
        starts = np.flatnonzero(after & (~before | edge))
        ends = np.flatnonzero(before & (~after | edge))
        return starts, ends, np.searchsorted(starts, self.bounds)

    def line_spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every line that holds a word."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate((self.bounds[:-1], breaks + 1)))
        ends = np.sort(np.concatenate((breaks, self.bounds[1:])))
        full = np.concatenate(([0], np.cumsum(~_BLANK[self.data])))
        kept = full[ends] > full[starts]
        starts, ends = starts[kept], ends[kept]
        return starts, ends, np.searchsorted(self.bounds, starts, "right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """Hash of each span of bytes; ``lower`` treats A-Z as a-z."""
        data = _LOWER[self.data] if lower else self.data
        return run_hashes(_BYTE_VALUES[data], starts, ends)

    def text_sums(self, flags: np.ndarray) -> np.ndarray:
        """Sum over each text of a value per byte."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of whole texts of about ``most_bytes``; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield Texts(slice(first, last), data[offsets[first]: offsets[last]],
                    offsets[first: last + 1] - offsets[first])
        first = last


def window_hashes(values: np.ndarray, firsts: np.ndarray, width: int,
                  keep_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``width`` consecutive values within one text.

    ``firsts`` holds the index of each text's first value and the total.  Returns
    the hashes in order and, for each text, the index of its first window (plus
    the total).  A text with fewer values has no window, or with ``keep_short`` one
    of all its values, if it has any.
    """
    sizes = np.diff(firsts)
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1) if keep_short else 0)
    window_firsts = np.concatenate(([0], np.cumsum(counts)))
    starts = np.arange(window_firsts[-1]) + np.repeat(firsts[:-1] - window_firsts[:-1], counts)
    ends = np.minimum(starts + width, np.repeat(firsts[1:], counts))
    return run_hashes(values, starts, ends), window_firsts
