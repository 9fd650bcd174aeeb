"""Boosted trees for a yes-or-no label, grown on a bounded sample of rows.

All nodes of a level share one histogram, so a tree costs a few array operations per
level.  The fitted trees are flat node arrays, small enough to ship to every task, where
all rows walk down all trees together.  A task may grow a single tree on top of scores
that others have reached; such trees are put together with :meth:`Trees.and_mean_of`.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

ROWS_TOGETHER = 8192


@dataclass
class Trees:
    """Nodes of all trees in a row; a leaf is its own child.

    A row goes left if its ``feature`` is at most ``cut``, or for a category
    (``equal``) if it is exactly ``cut``.
    """

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    equal: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @classmethod
    def none(cls, base: float) -> Trees:
        """No trees yet: every row scores ``base``."""
        return cls.from_lists({f.name: [] for f in fields(cls)} | {"base": [base], "depth": [0]})

    def and_mean_of(self, trees: list[Trees], step: float) -> Trees:
        """These trees and others, which together count as ``step`` times their mean."""
        if not trees:
            return self
        parts = {f.name: [getattr(self, f.name)] for f in fields(self)}
        for tree in trees:
            offset = sum(map(len, parts["feature"]))
            for name in ("roots", "left", "right"):
                parts[name].append(getattr(tree, name) + offset)
            for name in ("feature", "cut", "equal"):
                parts[name].append(getattr(tree, name))
            parts["value"].append(tree.value * step / len(trees))
        joined = {name: np.concatenate(arrays) for name, arrays in parts.items() if name not in ("base", "depth")}
        return Trees(base=self.base, depth=max(self.depth, *(t.depth for t in trees)), **joined)

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label for each row of ``x``."""
        return 1 / (1 + np.exp(-self.scores(x)))

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the label for each row of ``x``."""
        found = np.empty(len(x))
        # A category goes left between its own number and that number, a number up to the cut.
        least = np.where(self.equal, self.cut, -np.inf)
        ends = np.append(self.roots[1:], len(self.feature))
        for first in range(0, len(x), ROWS_TOGETHER):
            part = x[first: first + ROWS_TOGETHER]
            rows, columns = np.arange(len(part)), part.T.ravel()
            values = np.empty((len(part), len(self.roots)))
            # Tree by tree, so that all that is looked up stays in the processor's cache.
            for number, (root, end) in enumerate(zip(self.roots, ends)):
                start, low, high = self.feature[root:end] * len(part), least[root:end], self.cut[root:end]
                left, right = self.left[root:end] - root, self.right[root:end] - root
                children = np.stack([right, left], axis=1).ravel()
                node = np.zeros(len(part), int)
                for _ in range(self.depth):
                    own = columns[start[node] + rows]
                    node = children[2 * node + ((own <= high[node]) & (own >= low[node]))]
                values[:, number] = self.value[root:end][node]
            found[first: first + ROWS_TOGETHER] = self.base + values.sum(axis=1)
        return found

    def to_lists(self) -> dict[str, list[float]]:
        """Plain lists of numbers, for storage."""
        return {f.name: np.atleast_1d(getattr(self, f.name)).astype(float).tolist() for f in fields(self)}

    @classmethod
    def from_lists(cls, lists: dict[str, list[float]]) -> Trees:
        whole = {name: np.array(lists[name], int) for name in ("roots", "feature", "left", "right")}
        return cls(base=lists["base"][0], depth=int(lists["depth"][0]), equal=np.array(lists["equal"], bool),
                   cut=np.array(lists["cut"]), value=np.array(lists["value"]), **whole)


class _Histogram:
    """Columns cut into bins, laid side by side, so that one bin number names column and bin."""

    def __init__(self, x: np.ndarray, categories: list[bool], bins: int):
        edges = [np.arange(int(c.max(initial=0)) + 1.0) if cat
                 else np.append(np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])), np.inf)
                 for c, cat in zip(x.T, categories)]
        self.widths = np.array([len(e) for e in edges])
        self.starts = np.cumsum(self.widths) - self.widths
        # One row per column, so that a column's sums stay in the processor's cache.
        self.codes = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)])
        self.cuts = np.concatenate(edges)
        self.column = np.repeat(np.arange(len(edges)), self.widths)
        self.equal = np.array(categories)[self.column]

    def left_sums(self, slots: np.ndarray, rows: np.ndarray, values: list[np.ndarray], nodes: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each of ``values``, per node: the sum that goes left for a split at each bin, and the node's total."""
        own = [np.empty((nodes, len(self.cuts))) for _ in values]
        values = [v[rows] for v in values]
        for codes, width, start in zip(self.codes, self.widths, self.starts):
            at = slots * width + codes[rows]
            for sums, v in zip(own, values):
                sums[:, start: start + width] = np.bincount(at, v, nodes * width).reshape(nodes, width)
        return [self._left(sums) for sums in own]

    def _left(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        running = np.cumsum(own, axis=1)
        before = np.concatenate((np.zeros((len(own), 1)), running), axis=1)[:, self.starts[self.column]]
        return np.where(self.equal, own, running - before), running[:, self.widths[0] - 1]


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, categories: list[bool] | None = None,
        signs: list[int] | None = None, trees: int = 60, depth: int = 3, rate: float = 0.2, row_sample: float = 1.0,
        l1: float = 0.0, l2: float = 1.0, least_weight: float = 1e-3, bins: int = 64, seed: int = 42,
        scores: np.ndarray | None = None) -> Trees:
    """Fit trees to rows ``x`` and labels ``y`` (0 or 1).

    ``categories`` marks columns of category numbers, which split one category from
    the rest.  With ``signs`` the score never falls (1) or never rises (-1) as a
    column grows: splits that break this are not taken, and the middle of two
    children's values bounds all values below them.  ``l1`` and ``l2`` shrink leaf
    values; ``least_weight`` is the least sum of second derivatives in a leaf.  With
    ``scores``, log-odds that the rows have already, the trees only add to those.
    """
    weight = np.ones(len(y)) if weight is None else weight
    table = _Histogram(x, categories or [False] * x.shape[1], bins)
    sign = np.array(signs or [0] * x.shape[1])[table.column]
    random = np.random.default_rng(seed)
    share = ((weight * y).sum() + 0.5) / (weight.sum() + 1)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(y), base) if scores is None else scores.copy()
    nodes: dict[str, list[np.ndarray]] = {k: [] for k in ("feature", "cut", "equal", "left", "right", "value")}
    roots, made = [], 0

    def best_value(g, h, low, high):
        return np.clip(-np.sign(g) * np.maximum(np.abs(g) - l1, 0) / (h + l2), low, high)

    def gain(g, h, value):
        return -(2 * g * value + (h + l2) * value ** 2 + 2 * l1 * np.abs(value))

    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        drawn = weight * (random.random(len(y)) < row_sample)
        slope, bend = drawn * (p - y), drawn * p * (1 - p)
        first, count = made, 1
        roots.append(made)
        low, high = np.array([-np.inf]), np.array([np.inf])
        value = best_value(slope.sum(keepdims=True), bend.sum(keepdims=True), low, high)
        rows, slots = np.arange(len(y)), np.zeros(len(y), np.int64)
        for level in range(depth + 1):
            ids = np.arange(first, first + count)
            made = first + count
            column, cut, equal, left, right = np.zeros(count, int), np.full(count, np.inf), np.zeros(count, bool), ids.copy(), ids.copy()
            split = np.zeros(count, bool)
            if level < depth:
                (gl, g), (hl, h) = table.left_sums(slots, rows, [slope, bend], count)
                gr, hr = g[:, None] - gl, h[:, None] - hl
                vl, vr = (best_value(a, b, low[:, None], high[:, None]) for a, b in ((gl, hl), (gr, hr)))
                gains = gain(gl, hl, vl) + gain(gr, hr, vr) - gain(g, h, value)[:, None]
                gains[(hl < least_weight) | (hr < least_weight) | (sign * (vr - vl) < 0)] = -np.inf
                at = gains.argmax(axis=1)
                split = gains[np.arange(count), at] > 1e-6
            if split.any():
                chosen, here = at[split], np.flatnonzero(split)
                column[here], cut[here], equal[here] = table.column[chosen], table.cuts[chosen], table.equal[chosen]
                left[here] = made + 2 * np.arange(len(here))
                right[here] = left[here] + 1
                pair = [v[here, chosen] for v in (vl, vr)]
                middle, s = (pair[0] + pair[1]) / 2, sign[chosen]
                lows = np.stack([np.where(s < 0, middle, low[here]), np.where(s > 0, middle, low[here])], axis=1)
                highs = np.stack([np.where(s > 0, middle, high[here]), np.where(s < 0, middle, high[here])], axis=1)
            for name, column_values in zip(nodes, (column, cut, equal, left, right, np.where(split, 0.0, rate * value))):
                nodes[name].append(column_values)
            done = ~split[slots]
            score[rows[done]] += rate * value[slots[done]]
            if not split.any():
                break
            rows, slots = rows[~done], slots[~done]
            code, wanted = table.codes[column[slots], rows], (at - table.starts[column])[slots]
            goes_left = np.where(equal[slots], code == wanted, code <= wanted)
            slots = left[slots] - made + ~goes_left
            first, count = made, 2 * len(here)
            value, low, high = np.stack(pair, axis=1).ravel(), lows.ravel(), highs.ravel()
    arrays = {k: np.concatenate(v) if v else np.zeros(0) for k, v in nodes.items()}
    return Trees(base, depth, np.array(roots), **arrays)
