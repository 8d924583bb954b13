"""Fits that share their passes over a distributed table.

Every task holds a block of the rows.  A fit is a generator: it yields sums
over its block (of gradients, of products, of errors) and gets back the same
sums over all rows.  All fits of a search move on in lockstep, so each step
exchanges the sums of all of them at once.  Tasks compute the same steps from
the same sums, and the first one returns the results.

A table of up to ``BLOCK_ROWS`` rows needs one task, and several fits on it run
side by side.  Beyond that, fits with few
steps wait for each other in a barrier stage, which Spark restarts as a whole
when an executor is lost.  Every exchange there takes a second, however small
it is.  Fits with many steps are ``Planned`` instead: each step is a short job
over blocks that stay in the executors' memory.  A search runs in slices of
rounds, so at most one slice is repeated when blocks are lost.
"""

from __future__ import annotations

import base64
import json
import pickle
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark import BarrierTaskContext, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.models import scaling

BLOCK_ROWS = 250_000
#: How often a planned fit is started before the loss of its blocks ends it.
STARTS = 3


@dataclass
class Rows:
    """A block of rows: standardised inputs and label, which rows only measure the fit, and a mixed number each."""

    x: np.ndarray
    y: np.ndarray
    held: np.ndarray
    mixed: np.ndarray
    binned: list = field(default_factory=list)

    def cells(self, edges: list[list[float]]) -> np.ndarray:
        """The bin of every row, one line per input; fits with the same edges share them."""
        for known, cells in self.binned:
            if known == edges:
                return cells
        self.binned.append((edges, np.stack([np.searchsorted(e, self.x[:, k]) for k, e in enumerate(edges)]).astype(np.uint8)))
        return self.binned[-1][1]


@dataclass
class Planned:
    """A fit in two parts, for use as ``start`` of ``run``.

    ``plan(fit)`` is a generator that sees no rows: it yields questions and
    gets the sums of all answers.  ``block(rows, fit)`` holds a block of rows;
    its ``take`` notes what a question changes, its ``answer`` changes nothing
    that a later question needs.
    """

    plan: Callable[[dict], Iterator]
    block: Callable[[Rows, dict], object]

    def __call__(self, rows: Rows, fit: dict) -> Iterator:
        """The fit as one generator beside its rows."""
        block, steps, sums = self.block(rows, fit), self.plan(fit), None
        while True:
            try:
                ask = steps.send(sums)
            except StopIteration as end:
                return end.value
            block.take(ask)
            sums = yield block.answer(ask)


def standard_inputs(stats: dict, features: Sequence[str]):
    """Z-scores of the features as one array column; a missing value takes its mean, 0."""
    return F.array(*[F.coalesce(F.nanvl((F.col(c).cast("double") - F.lit(stats["mean"][c])) / F.lit(stats["std"][c]), F.lit(0.0)),
                                F.lit(0.0)) for c in features])


def fitting_table(rows: DataFrame, features: Sequence[str], label: str, held=None) -> tuple[DataFrame, dict]:
    """Standardised rows for ``run``, and the statistics of those that are fitted; rows under ``held`` only measure."""
    held = F.lit(False) if held is None else F.coalesce(held, F.lit(False))
    stats = scaling.fit_statistics(rows.where(~held), features, label)
    y = (F.col(label) - F.lit(stats["mean"][label])) / F.lit(stats["std"][label])
    x = standard_inputs(stats, features)
    return rows.where(F.col(label).isNotNull()).select(x.alias("x"), y.alias("y"), held.alias("held"),
                                                       F.xxhash64(x, y).alias("mixed")), stats


def advance(fits: list[Iterator], total: Callable[[np.ndarray], np.ndarray]) -> list:
    """Runs generators to their end; what they yield at a step is summed by one call of ``total``."""
    results, answers = [None] * len(fits), dict.fromkeys(range(len(fits)))
    while answers:
        asked = {}
        for n, answer in answers.items():
            try:
                asked[n] = fits[n].send(answer)
            except StopIteration as end:
                results[n] = end.value
        if not asked:
            break
        sums = total(np.concatenate([a.ravel() for a in asked.values()]))
        ends = np.cumsum([a.size for a in asked.values()])
        answers = {n: part.reshape(a.shape) for (n, a), part in zip(asked.items(), np.split(sums, ends[:-1]))}
    return results


def _block(batches: Iterator[pd.DataFrame], width: int) -> Rows:
    held = [b for b in batches if len(b)]
    joined = {c: np.concatenate([b[c].to_numpy() for b in held]) if held else np.zeros(0) for c in ("y", "held", "mixed", "x")}
    return Rows(np.stack(joined["x"]) if held else np.zeros((0, width)), joined["y"].astype(float), joined["held"].astype(bool),
                joined["mixed"].astype(np.int64).view(np.uint64))


def _run_planned(table: DataFrame, width: int, start: Planned, fits: Sequence[dict], tasks: int) -> list:
    """Results of planned fits; every step is a job over ``tasks`` blocks, and the driver holds only sums."""

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = _block(batches, width)
        yield pd.DataFrame({"blocks": [pickle.dumps([start.block(rows, fit) for fit in fits])]})

    def taken(blocks: list, asked: dict) -> list:
        for n, ask in asked.items():
            blocks[n].take(ask)
        return blocks

    kept = table.repartition(tasks, "mixed").mapInPandas(prepare, "blocks binary").rdd.map(lambda r: pickle.loads(r.blocks))
    kept.persist(StorageLevel.MEMORY_AND_DISK)
    steps, results, answers = [start.plan(fit) for fit in fits], [None] * len(fits), dict.fromkeys(range(len(fits)))
    try:
        while True:
            asked = {}
            for n, answer in answers.items():
                try:
                    asked[n] = steps[n].send(answer)
                except StopIteration as end:
                    results[n] = end.value
            if not asked:
                return results
            before, changes = kept, {n: ask for n, ask in asked.items() if ask.get("number") is not None}
            if changes:
                kept = before.map(lambda blocks, changes=changes: taken(blocks, changes)).persist(StorageLevel.MEMORY_AND_DISK)
                kept.localCheckpoint()  # or the lineage would grow with every round
            parts = kept.map(lambda blocks, asked=asked: [blocks[n].answer(ask) for n, ask in asked.items()]).collect()
            answers = {n: np.sum(found, axis=0) for n, found in zip(asked, zip(*parts))}
            if changes:
                before.unpersist()
    finally:
        kept.unpersist()


def run(table: DataFrame, width: int, start: Callable[[Rows, dict], Iterator], fits: Sequence[dict],
        block_rows: int = BLOCK_ROWS) -> list[dict]:
    """Results of ``start(rows, fit)`` for each of ``fits`` over all of ``table``, a written table of ``fitting_table``."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-table.count() // block_rows))
    if blocks > 1 and isinstance(start, Planned):
        for left in reversed(range(STARTS)):
            try:
                return _run_planned(table, width, start, fits, max(blocks, cores))
            except Py4JJavaError as lost:
                if not left or "CHECKPOINT_RDD_BLOCK_ID_NOT_FOUND" not in str(lost):
                    raise
    tasks = min(blocks, cores)
    if tasks == 1 and len(fits) > 1:  # fits that need no exchange run side by side, each as a job of one task
        with ThreadPoolExecutor(len(fits)) as pool:
            return list(pool.map(lambda fit: run(table, width, start, [fit], block_rows)[0], fits))

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = _block(batches, width)
        context = BarrierTaskContext.get() if tasks > 1 else None

        def total(sums: np.ndarray) -> np.ndarray:
            if context is None:
                return sums
            parts = context.allGather(base64.b64encode(sums.astype(np.float64).tobytes()).decode())
            return np.sum([np.frombuffer(base64.b64decode(p)) for p in parts], axis=0)

        results = advance([start(rows, fit) for fit in fits], total)
        if context is None or context.partitionId() == 0:
            yield pd.DataFrame({"n": range(len(results)), "result": [json.dumps(r) for r in results]})

    dealt = table.repartition(tasks, "mixed") if tasks > 1 else table.coalesce(1)
    found = dealt.mapInPandas(work, "n int, result string", barrier=tasks > 1).collect()
    return [json.loads(r.result) for r in sorted(found, key=lambda r: r.n)]
