"""Hard negatives: vectors of other labels that score nearly as high as an anchor's own positives.

Candidates are dealt into blocks, and each block is indexed once by a cover
tree.  An extra component gives all vectors of a block the same length, so
they lie on a sphere and an inner product depends on an angle alone.  Every
node holds a centre and the largest angle to anything below it; both bound the
scores below the node.  A search goes down level by level and leaves out nodes
whose scores lie outside the wanted window.  Each query first visits the leaf
with its highest bound.  Then every leaf is visited once, by all queries for
which it can still hold a better score than those found.  Scores that count
are computed exactly, once for all windows of an anchor.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltframe.llm.common import spread, staged

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative scores from 50 to 95 percent of the positive.
LOWEST_PERCENT, HIGHEST_PERCENT = 50, 95
#: Candidates in a tree, queries that meet a tree at a time, balls below a node, candidates in a leaf.
TREE_ROWS, QUERY_ROWS, FANOUT, LEAF_ROWS = 16_384, 8_192, 16, 512
#: Scores held at a time; a leaf of copies of one vector can be as large as its tree.
CELLS = 4_000_000


def labelled_numbers(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and v = floor(scale * x) of rows with a label and a vector of finite components.

    Rows that share a vec_id count as one, the least by label and vector.
    """
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.struct(F.col("label").cast("long").alias("label"),
                     F.transform(x, lambda c: F.floor(c * scale).cast("double")).alias("v"))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(whole).alias("row")).select("vec_id", "row.*"))


def _matrix(rows, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components; missing ones are zero and further ones meet nothing."""
    out = np.zeros((len(rows), width))
    for i, r in enumerate(rows):
        out[i, :min(len(r), width)] = r[:width]
    return out


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


class CoverTree:
    """Cover tree over the vectors of a block (vec_id, label, v), for exact searches by inner product."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("vec_id")
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.x = _matrix(rows["v"], max(map(len, rows["v"]), default=0))
        squares = (self.x ** 2).sum(axis=1)
        self.length = max(float(np.sqrt(squares.max(initial=0))), 1.0)
        sphere = np.hstack([self.x, np.sqrt(np.maximum(self.length ** 2 - squares, 0))[:, None]]) / self.length
        # Levels of nodes: centre (a row), covering angle, number of the node above; leaves with their rows.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.leaves: dict[tuple[int, int], np.ndarray] = {}
        open_nodes = [(0, 0, np.arange(len(rows)))]
        while open_nodes:
            self.levels.append((np.array([c for c, _, _ in open_nodes]), np.array(
                [_angles(sphere[held] @ sphere[c]).max() for c, _, held in open_nodes]), np.array([up for _, up, _ in open_nodes])))
            below = []
            for n, (centre, _, held) in enumerate(open_nodes):
                balls = self._cover(sphere, centre, held) if len(held) > LEAF_ROWS else []
                if len(balls) < 2:
                    self.leaves[len(self.levels) - 1, n] = held
                else:
                    below += [(c, n, part) for c, part in balls]
            open_nodes = below

    @staticmethod
    def _cover(sphere: np.ndarray, centre: int, held: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Balls around far-apart centres: until they cover at half the angle, or ``FANOUT`` are there."""
        points = sphere[held]
        nearest = _angles(points @ sphere[centre])
        whole, owner, centres = nearest.max(), np.zeros(len(held), np.int64), [centre]
        while nearest.max() > whole / 2 and len(centres) < FANOUT:
            centres.append(held[nearest.argmax()])
            away = _angles(points @ sphere[centres[-1]])
            closer = away < nearest
            nearest[closer], owner[closer] = away[closer], len(centres) - 1
        return [(c, held[owner == n]) for n, c in enumerate(centres) if (owner == n).any()]

    def search(self, q: np.ndarray, ids: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray,
               same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Per query the ``k`` best scores in [low, high] and their vec_ids; places without one score -inf.

        Only candidates with the query's label count, or only those with another, and never its own vec_id.
        """
        q = _matrix(q, self.x.shape[1])
        lengths = np.sqrt((q ** 2).sum(axis=1)) * self.length
        slack = 1e-6 * lengths + 1e-6
        wanted, most = np.ones((len(q), 1), bool), np.full((len(q), 1), np.inf)
        leaves, bounds = [], []
        for level, (centres, angles, above) in enumerate(self.levels):
            at = _angles(q @ self.x[centres].T / np.maximum(lengths, 1e-9)[:, None])
            top = lengths[:, None] * np.cos(np.maximum(at - angles, 0)) + slack[:, None]
            bottom = lengths[:, None] * np.cos(np.minimum(at + angles, np.pi)) - slack[:, None]
            most = np.minimum(top, most[:, above])
            wanted = wanted[:, above] & (most >= low[:, None]) & (bottom <= high[:, None])
            here = [n for n in range(len(centres)) if (level, n) in self.leaves]
            leaves += [self.leaves[level, n] for n in here]
            bounds.append(np.where(wanted, most, -np.inf)[:, here])
        bound = np.hstack(bounds)
        scores, found = np.full((len(q), k), -np.inf), np.full((len(q), k), np.iinfo(np.int64).max)
        first = bound.argmax(axis=1) if leaves else np.zeros(len(q), np.int64)
        by_bound = np.argsort(-bound.max(axis=0, initial=-np.inf))
        for asking in (lambda n: first == n, lambda n: first != n):
            for n in by_bound:
                some = np.flatnonzero(asking(n) & (bound[:, n] > -np.inf) & (bound[:, n] >= scores[:, -1]))
                at_once = max(1, CELLS // len(leaves[n]))
                for a in range(0, len(some), at_once):
                    self._visit(leaves[n], q, some[a:a + at_once], ids, labels, low, high, same_label, scores, found)
        return scores, found

    def _visit(self, held, q, some, ids, labels, low, high, same_label, scores, found) -> None:
        """Puts the best candidates of a leaf among those that the queries ``some`` have found so far."""
        _, one, each = np.unique(ids[some], return_index=True, return_inverse=True)
        s = (q[some[one]] @ self.x[held].T)[each]
        fits = (s >= np.maximum(low[some], scores[some, -1])[:, None]) & (s <= high[some, None])
        fits &= (self.labels[held] == labels[some, None]) == same_label
        fits &= self.ids[held] != ids[some, None]
        better = fits.any(axis=1)
        if not better.any():
            return
        some, s = some[better], np.where(fits[better], s[better], -np.inf)
        k, rows = scores.shape[1], np.arange(len(some))
        all_scores, all_ids = [scores[some]], [found[some]]
        for _ in range(min(k, len(held))):
            top = s.argmax(axis=1)  # the first of equal scores, so the smallest vec_id
            all_scores.append(s[rows, top][:, None])
            all_ids.append(np.where(s[rows, top] > -np.inf, self.ids[held[top]], np.iinfo(np.int64).max)[:, None])
            s[rows, top] = -np.inf
        both, names = np.hstack(all_scores), np.hstack(all_ids)
        order = np.lexsort((names, -both), axis=1)[:, :k]
        scores[some], found[some] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)


def best_scores(candidates: DataFrame, queries: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best of ``candidates`` (vec_id, label, v) for each of ``queries``: query, rank, vec_id and score.

    ``queries`` (query, vec_id, label, v, low, high) is a written table, and so
    is ``candidates``.  Each block of candidates meets each part of the
    queries in a task of its own, so memory is bounded for any number of either.
    Queries with the same vec_id have the same vector and stay together.
    """
    blocks, parts = (max(1, -(-df.count() // size)) for df, size in ((candidates, TREE_ROWS), (queries, QUERY_ROWS)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda key, n: (spread(key) % n).cast("int")
    held = candidates.select("*", dealt("vec_id", blocks).alias("block"), every(parts).alias("part"))
    asked = queries.select("*", every(blocks).alias("block"), dealt("vec_id", parts).alias("part"))

    def solve(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if held.empty or asked.empty:
            return pd.DataFrame({"query": [], "vec_id": [], "score": []}, dtype="int64")
        asked = asked.sort_values("vec_id")
        scores, found = CoverTree(held).search(
            asked["v"].tolist(), asked["vec_id"].to_numpy(), asked["label"].to_numpy(), asked["low"].to_numpy(),
            asked["high"].to_numpy(), same_label, k)
        row, place = np.nonzero(scores > -np.inf)
        return pd.DataFrame({"query": asked["query"].to_numpy()[row], "vec_id": found[row, place],
                             "score": scores[row, place].astype(np.int64)})

    best = (held.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
            .applyInPandas(solve, "query long, vec_id long, score long"))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query", "rank", "vec_id", "score"))


def mine(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id and both scores of the hard negatives of ``vectors``.

    ``vectors`` has vec_id, label and embedding; ``anchors`` is a condition on
    vec_id.  An anchor's positives are its best-scoring rows of the same label.
    A negative has another label and scores from 50 to 95 percent of the
    positive.  Ties go to the smaller vec_id, and fewer rows come back where
    fewer exist.  Rows without a label or with a null or non-finite component
    take no part; without anchors the result is empty.
    """
    rows = staged(labelled_numbers(vectors), "negatives-numbers")
    asked = rows.where(anchors).select(F.col("vec_id").alias("query"), "*", F.lit(float("-inf")).alias("low"),
                                       F.lit(float("inf")).alias("high"))
    own = best_scores(rows, asked, True, positives).select(
        F.col("query").alias("anchor_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        (F.col("query") * positives + F.col("rank") - 1).alias("query"))
    own = staged(own, "negatives-positives")
    window = staged(own.join(rows, F.col("anchor_id") == F.col("vec_id")).select(
        "query", "vec_id", "label", "v", (F.col("positive_score") * LOWEST_PERCENT / 100).alias("low"),
        (F.col("positive_score") * HIGHEST_PERCENT / 100).alias("high")).where("low <= high"), "negatives-windows")
    found = best_scores(rows, window, False, negatives)
    return found.join(own, "query").select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                                           "positive_score", F.col("score").alias("negative_score"))
