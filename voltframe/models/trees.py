"""Regression trees grown leaf by leaf on binned inputs, boosted for the absolute error.

A tree asks for sums of gradients, weights and rows per input and bin of new
leaves; those of the sibling are the rest of their parent's.  The leaf with the
highest gain is split next, until the tree has its number of leaves.  All
leaves whose turn may come are asked for together, so a tree takes about as
many questions as it is deep.
The absolute error is smoothed near zero, and its tangent parabola gives each
row a weight, so a leaf's value follows from the same sums.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

from voltframe.models.lockstep import Planned, Rows

BINS = 32
#: Residuals below this many label deviations count as nearly zero.
SMOOTH = 0.05
#: Leaves whose sums are asked for at a time, so that the answers of all blocks stay small.
MOST_LEAVES = 64


def _shrunk(gradient, penalty):
    return np.sign(gradient) * np.maximum(np.abs(gradient) - penalty, 0)


def _best_splits(sums: np.ndarray, columns: np.ndarray, p: dict) -> list[tuple[float, int, int]]:
    """Gain, input and last bin on the left of the best split of each leaf, from ``sums`` (leaves, 3, inputs, bins)."""
    left = sums.cumsum(axis=3)
    whole, left = left[..., -1:], left[..., :-1]
    right = whole - left
    worth = lambda s: _shrunk(s[:, 0], p["l1"]) ** 2 / (s[:, 1] + p["l2"] + 1e-12)
    gain = worth(left) + worth(right) - worth(whole)
    gain[~columns | (np.minimum(left[:, 2], right[:, 2]) < p["least_rows"])] = -np.inf
    cuts, flat = gain.shape[2], gain.reshape(len(gain), -1)
    return [(float(flat[leaf, at]), int(at) // cuts, int(at) % cuts) for leaf, at in enumerate(flat.argmax(axis=1))]


def grow(root: np.ndarray, columns: np.ndarray, p: dict) -> Iterator:
    """One tree, from the sums of all rows; asks for those of new leaves, all that may still be split at once."""
    tree = {"input": [], "bin": [], "left": [], "right": []}
    held, depth, value, best = [], [], [], []

    def settle(leaves: list[np.ndarray], levels: list[int]) -> None:
        """Notes new leaves; of those at the depth limit only the first input's sums are known."""
        g, w = np.stack([sums[:2, 0] for sums in leaves]).sum(axis=2).T
        held.extend(leaves)
        depth.extend(levels)
        value.extend((p["rate"] * _shrunk(g, p["l1"]) / (w + p["l2"] + 1e-12)).tolist())
        open_ones = [sums for sums, level in zip(leaves, levels) if level < p["depth"]]
        found = iter(_best_splits(np.stack(open_ones), columns, p) if open_ones else [])
        best.extend(next(found) if level < p["depth"] else (0.0, 0, 0) for level in levels)

    def leaf() -> int:
        for name, empty in (("input", -1), ("bin", 0), ("left", 0), ("right", 0)):
            tree[name].append(empty)
        return len(tree["input"]) - 1

    def splits() -> list[int]:
        """Leaves in the order in which they are split, the one with the highest gain first, as far as their sums are known."""
        order, waiting = [], [(-best[0][0], 0, 0)]
        while waiting and len(order) + 1 < p["leaves"]:
            gain, _, node = heapq.heappop(waiting)
            if -gain <= 1e-9:
                break
            order.append(node)
            if tree["input"][node] >= 0:
                for side, name in enumerate(("left", "right")):
                    below = tree[name][node]
                    heapq.heappush(waiting, (-best[below][0], 2 * len(order) - 1 + side, below))
        return order

    leaf()
    settle([root], [0])
    while True:
        order = splits()
        new = [node for node in order if tree["input"][node] < 0]
        last = [node for node in new if depth[node] + 1 == p["depth"]]
        new = [node for node in new if depth[node] + 1 < p["depth"]][:MOST_LEAVES] + last
        if not new:
            break
        smaller = []
        for node in new:
            _, column, cut = best[node]
            tree["input"][node], tree["bin"][node] = column, cut
            tree["left"][node], tree["right"][node] = leaf(), leaf()
            few_left = held[node][2, column, :cut + 1].sum() * 2 <= held[node][2, column].sum()
            smaller.append(tree["left" if few_left else "right"][node])
        wide = len(new) - len(last)
        found = yield {"tree": tree, "leaves": smaller[:wide], "whole": smaller[wide:]}
        parts = [*found[:wide * root.size].reshape(-1, *root.shape), *found[wide * root.size:].reshape(-1, 3, 1, BINS)]
        below = []
        for node, at, part in zip(new, smaller, parts):
            rest = held[node][:, :part.shape[1]] - part
            below += (part, rest) if at == tree["left"][node] else (rest, part)
            held[node] = None
        settle(below, [depth[node] + 1 for node in new for _ in range(2)])
    # Leaves that others overtook stay whole; the rest is numbered in the order of the splits.
    number = {0: 0}
    for n, node in enumerate(order):
        number[tree["left"][node]], number[tree["right"][node]] = 2 * n + 1, 2 * n + 2
    split, kept = set(order), sorted(number, key=number.get)
    return {"input": [tree["input"][k] if k in split else -1 for k in kept], "bin": [tree["bin"][k] if k in split else 0 for k in kept],
            "left": [number[tree["left"][k]] if k in split else 0 for k in kept],
            "right": [number[tree["right"][k]] if k in split else 0 for k in kept], "value": [value[k] for k in kept]}


def predict(trees: list[dict], x: np.ndarray) -> np.ndarray:
    """Sum of the trees' values for standardised inputs ``x``."""
    out, every = np.zeros(len(x)), np.arange(len(x))
    for tree in trees:
        column, cut, left, right, value = (np.array(tree[k]) for k in ("input", "cut", "left", "right", "value"))
        at = np.zeros(len(x), np.int64)
        while (inner := column[at] >= 0).any():
            below = np.where(x[every, column[at]] <= cut[at], left[at], right[at])
            at = np.where(inner, below, at)
        out += value[at]
    return out


def plan(fit: dict) -> Iterator:
    """Adds up to ``fit["rounds"]`` trees to ``fit["trees"]``; returns the new trees and the error after each.

    The error is the mean absolute one of the held rows.  A fit with held rows
    ends in the round at which its best error is ``patience`` rounds old.
    Each tree sees a share of the rows and of the inputs, drawn by its number,
    so a fit that goes on later gives the same trees as one that never stopped.
    """
    p, edges = fit["params"], fit["edges"]
    trees, errors, grown = [], [], None
    first, end = len(fit["trees"]), len(fit["trees"]) + fit["rounds"]
    for number in range(first, end + 1):
        found = yield {"add": grown, "number": number}
        off, n = found[:2]
        if grown and n:
            errors.append(float(off / n))
            curve = fit["errors"] + errors
            if len(curve) - 1 - int(np.argmin(curve)) >= fit["patience"]:
                break
        if number == end:
            break
        columns = np.zeros(len(edges), bool)
        order = np.random.default_rng([p["seed"], number]).permutation(len(edges))
        columns[order[:max(1, round(p["column_share"] * len(edges)))]] = True
        grown = yield from grow(found[2:].reshape(3, len(edges), BINS), columns[:, None], p)
        cut = [float(edges[c][b]) if c >= 0 and b < len(edges[c]) else 0.0 for c, b in zip(grown["input"], grown["bin"])]
        trees.append({k: v for k, v in grown.items() if k != "bin"} | {"cut": cut})
    return {"trees": trees, "errors": errors}


class Block:
    """A block of rows as one fit sees it: binned inputs, and the sum of the trees so far."""

    def __init__(self, rows: Rows, fit: dict):
        self.params, self.y, self.held, self.mixed = fit["params"], rows.y, rows.held, rows.mixed
        self.cells = rows.cells(fit["edges"])
        self.margin = predict(fit["trees"], rows.x)
        self.drawn = self.at = None

    def take(self, ask: dict) -> None:
        """Starts the next round, with the tree of the last one added."""
        if "number" in ask:
            if ask["add"]:
                self.margin = self.margin + np.array(ask["add"]["value"])[self._leaf(ask["add"], np.zeros(len(self.y), np.int64))]
            self.number, self.drawn, self.at = ask["number"], None, None

    def answer(self, ask: dict) -> np.ndarray:
        """Error and sums of all rows at the start of a round, later the sums of the leaves asked for."""
        if self.drawn is None:
            self.drawn, self.at = self._draw(), np.zeros(len(self.y), np.int64)
        if "number" in ask:
            off = np.abs(self.y - self.margin)[self.held].sum()
            return np.concatenate([[off, self.held.sum()], self._sums(self.at, 1, len(self.cells)).ravel()])
        self.at = self._leaf(ask["tree"], self.at)
        found = []
        for leaves, inputs in ((ask["leaves"], len(self.cells)), (ask["whole"], 1)):  # leaves that stay whole need their totals only
            place = np.full(len(ask["tree"]["input"]), -1)
            place[leaves] = np.arange(len(leaves))
            found.append(self._sums(place[self.at], len(leaves), inputs).ravel() if leaves else np.zeros(0))
        return np.concatenate(found)

    def _draw(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Gradients and weights of the rows, and which of them the round's tree sees."""
        away = self.y - self.margin
        weight = 1 / np.sqrt(away * away + SMOOTH ** 2)
        draw = (self.mixed ^ np.uint64(self.params["seed"] * 1_000_003 + self.number)) * np.uint64(0x9E3779B97F4A7C15)
        return away * weight, weight, ~self.held & ((draw >> np.uint64(40)) < self.params["row_share"] * 2 ** 24)

    def _leaf(self, tree: dict, at: np.ndarray) -> np.ndarray:
        """The leaf of every row, from a node above it."""
        column, cut, left, right = (np.array(tree[k]) for k in ("input", "bin", "left", "right"))
        at, cells, many = at.copy(), self.cells.ravel(), len(at)
        rows = np.flatnonzero(column.take(at) >= 0)
        while len(rows):
            node = at.take(rows)
            below = cells.take(rows + column.take(node) * many) <= cut.take(node)
            node = np.where(below, left.take(node), right.take(node))
            at[rows] = node
            rows = rows[column.take(node) >= 0]
        return at

    def _sums(self, place: np.ndarray, places: int, inputs: int) -> np.ndarray:
        """Sums of gradients, weights and rows per place, bin and each of the first ``inputs``; rows at place -1 take no part."""
        gradient, weight, taken = self.drawn
        rows = np.flatnonzero(taken & (place >= 0))
        first, sums = place[rows] * BINS, np.empty((places, 3, inputs, BINS))
        parts = (gradient[rows], weight[rows], None)
        for k, cells in enumerate(self.cells[:inputs]):  # one input at a time, so that what is summed stays in the processor's cache
            at = first + cells.take(rows)
            for what, part in enumerate(parts):
                sums[:, what, k] = np.bincount(at, part, places * BINS).reshape(places, BINS)
        return sums


boost = Planned(plan, Block)
