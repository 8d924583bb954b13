"""Stretches of a text that repeat themselves with a fixed period.

A run is a stretch of words with period p (words p apart are identical) that
is at least four periods long and cannot be extended.  Every such run holds
four neighbouring points of the grid 0, p, 2p, ..., and those hold the same
word.  All grids together have only n log n points.  From a grid point g, the
run reaches as far as the texts from g and from g + p agree, in both
directions.

How far two places agree is answered from a difference cover: of every seven
positions, three are sampled so that any two places reach samples of both
after the same few words.  Only sampled suffixes are sorted; common lengths of
neighbours in that order and their minima over ranges give the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.llm.tokens import portions

#: A run is at least this many words and this many periods long.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Sampled positions modulo SPAN; the differences of two of them make every number below SPAN.
SPAN, COVER = 7, np.array([0, 1, 3])
_PLACE = np.array([0, 1, -1, 2, -1, -1, -1])
_SHIFT = np.array([[next(d for d in range(SPAN) if (i + d) % SPAN in COVER and (j + d) % SPAN in COVER)
                    for j in range(SPAN)] for i in range(SPAN)])


class CommonLengths:
    """How many words agree from two positions of ``words`` on; every text in it ends with a word of its own."""

    def __init__(self, words: np.ndarray):
        size = (len(words) // SPAN + 2) * SPAN
        ends = words.min(initial=0) - 1 - np.arange(size + SPAN - len(words))
        self.words = np.concatenate([words, ends])
        at = (np.arange(0, size, SPAN)[:, None] + COVER).ravel()
        _, rank = np.unique(self.words, return_inverse=True)
        first = rank[at].astype(np.int64)
        for t in range(1, SPAN):
            _, first = np.unique(first * len(self.words) + rank[at + t], return_inverse=True)
        # ranks[k]: order of the samples by their first SPAN * 2**k words.
        ranks, step, count = [first], len(COVER), len(at)
        while ranks[-1].max(initial=0) + 1 < count:
            later = np.zeros(count, np.int64)
            later[:max(0, count - step)] = ranks[-1][step:] + 1
            ranks.append(np.unique(ranks[-1] * (count + 1) + later, return_inverse=True)[1])
            step *= 2
        self.order = ranks[-1]
        sorted_samples = np.argsort(self.order)
        a, b = sorted_samples[:-1].copy(), sorted_samples[1:].copy()
        common = np.zeros(len(a), np.int64)
        for k in reversed(range(len(ranks))):
            inside = np.maximum(a, b) < count
            same = np.zeros(len(a), bool)
            same[inside] = ranks[k][a[inside]] == ranks[k][b[inside]]
            common[same] += SPAN << k
            a[same] += len(COVER) << k
            b[same] += len(COVER) << k
        left = at[sorted_samples[:-1]] + common, at[sorted_samples[1:]] + common
        common += self._few(*left, np.full(len(common), SPAN))
        # minima[k][i]: least common length of 2**k neighbours from i on.
        self.minima = [common]
        while len(common) > 1 << len(self.minima):
            half, last = 1 << (len(self.minima) - 1), self.minima[-1]
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _few(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common length of at most ``most`` words, fewer than SPAN or as many, by comparing them."""
        found = np.zeros(len(i), np.int64)
        for t in range(int(most.max(initial=0))):
            on = np.flatnonzero((found == t) & (t < most))
            on = on[np.maximum(i[on], j[on]) + t < len(self.words)]
            found[on[self.words[i[on] + t] == self.words[j[on] + t]]] += 1
        return found

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common length from each of ``i`` and the place of ``j`` beside it; no two places are equal."""
        shift = _SHIFT[i % SPAN, j % SPAN]
        found = self._few(i, j, shift)
        on = np.flatnonzero(found == shift)
        a, b = i[on] + shift[on], j[on] + shift[on]
        a = self.order[a // SPAN * len(COVER) + _PLACE[a % SPAN]]
        b = self.order[b // SPAN * len(COVER) + _PLACE[b % SPAN]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            here = level == k
            found[on[here]] += np.minimum(self.minima[k][low[here]], self.minima[k][high[here] - (1 << k)])
        return found


def grid_points(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods at which four neighbouring points of a period's grid hold the same word."""
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for p in range(1, longest // LEAST_PERIODS + 1):
        grid = words[::p]
        same = grid[1:] == grid[:-1]
        found = np.flatnonzero(same[2:] & same[1:-1] & same[:-2]) * p
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), p))
    return np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Start, length and smallest period of every run of each text (word numbers from 0 on), in that order."""
    sizes = np.array([len(t) for t in texts], np.int64)
    joined = np.concatenate([x for n, t in enumerate(texts) for x in (t, [-1 - n])]).astype(np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    out = [np.zeros((0, 3), np.int64)] * len(texts)
    # Texts without a match on any grid have no runs, and only the others are sorted.
    places, _ = grid_points(joined, int(sizes.max(initial=0)))
    busy = np.unique(np.searchsorted(starts, places, side="right") - 1)
    if not len(busy):
        return out
    if len(busy) < len(texts):
        for n, runs in zip(busy, find_runs([texts[n] for n in busy])):
            out[n] = runs
        return out
    places, periods = grid_points(joined, int(sizes.max()))
    onward = CommonLengths(joined)(places, places + periods)
    backward = CommonLengths(joined[::-1].copy())
    behind = np.zeros(len(places), np.int64)
    inner = places > 0
    behind[inner] = backward(len(joined) - places[inner], len(joined) - places[inner] - periods[inner])
    first, length = places - behind, behind + periods + onward
    keep = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
    runs = np.unique(np.stack([first, length, periods], axis=1)[keep], axis=0)
    # The same stretch comes up with multiples of its period too; the smallest stands first.
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])] if len(runs) else runs
    text = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs[:, 0] -= starts[text]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0], text))]
    return np.split(runs, np.searchsorted(np.sort(text), np.arange(1, len(texts))))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed text of every row of ``docs`` (doc_id, text).

    ``runs`` lists start, length and period, by start and period.  The
    collapsed text keeps only the first period of every run, its words joined
    by one space.  Null and empty texts have no runs and collapse to an empty
    text; repeated rows each get a row.  A whole text is held in one task;
    memory grows with its words.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies = batch["body"].tolist()
            for a, b in portions(bodies):
                words, codes = [t.split() for t in bodies[a:b]], {}
                texts = [np.fromiter((codes.setdefault(w, len(codes)) for w in held), np.int64, len(held)) for held in words]
                runs = find_runs(texts)
                collapsed = []
                for held, found in zip(words, runs):
                    if len(found):
                        edges = np.zeros(len(held) + 1, np.int64)
                        np.add.at(edges, found[:, 0] + found[:, 2], 1)
                        np.add.at(edges, found[:, 0] + found[:, 1], -1)
                        held = [held[i] for i in np.flatnonzero(edges.cumsum()[:-1] == 0)]
                    collapsed.append(b" ".join(held))
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b].to_numpy(), "collapsed": collapsed}
                                   | {name: [r[:, k] for r in runs] for k, name in enumerate(("starts", "lengths", "periods"))})

    found = (docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("body"))
             .mapInPandas(find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, collapsed binary, "
                                "starts array<long>, lengths array<long>, periods array<long>"))
    runs = F.transform(F.arrays_zip("starts", "lengths", "periods"), lambda r: F.struct(
        r["starts"].alias("start"), r["lengths"].alias("length"), r["periods"].alias("period")))
    return found.select("doc_id", runs.alias("runs"), F.col("collapsed").cast("string").alias("collapsed"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: how many runs it has, the longest of them, and digests of all runs and of the collapsed text.

    The longest run is the first of equal ones; without a run its columns are null.
    """
    runs = periodic_runs(docs)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                             (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return runs.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                       F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                       F.sha2("collapsed", 256).alias("collapsed_sha256")) \
        .select("doc_id", "n_runs", (-F.col("best.start")).alias("start"), "best.length", (-F.col("best.period")).alias("period"),
                F.expr("1000 * best.length div -best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
