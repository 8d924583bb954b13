"""Fitting, saving and applying the boosted and kernel price models."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe import session
from voltframe.models import kernel, lockstep, trees

# Depth-wise trees of the production model: every leaf above the depth limit may split.
BOOSTED_PARAMS = {"rate": 0.1, "depth": 5, "leaves": 32, "row_share": 0.8, "column_share": 0.8, "least_rows": 5,
                  "l1": 0.0, "l2": 1.0, "seed": 42}
# Trees bounded by their number of leaves, with penalties on the leaves' values.
LEAF_BUDGET_PARAMS = {"rate": 0.1, "depth": 12, "leaves": 31, "row_share": 0.7, "column_share": 0.7, "least_rows": 3,
                      "l1": 1e-3, "l2": 0.1, "seed": 42}
ROUNDS = 80


class PriceModel:
    """A fitted learner with its inputs and their scaling; ``transform`` adds the column ``pred``."""

    def __init__(self, held: dict):
        self.held = held

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with ``pred``; missing inputs take their fitting means."""
        learned, stats = self.held["learned"], self.held["stats"]
        mean, std = (stats[k][self.held["label"]] for k in ("mean", "std"))
        width = len(self.held["features"])

        @F.pandas_udf("double")
        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                x = np.stack(batch) if len(batch) else np.zeros((0, width))
                z = trees.predict(learned["trees"], x) if "trees" in learned else kernel.predict(learned, x)
                yield pd.Series(mean + std * z)

        return df.withColumn("pred", predict(lockstep.standard_inputs(stats, self.held["features"])))

    def save(self, spark: SparkSession, path: str) -> None:
        """Adds the model to those under ``path``; the newest one is in use, earlier ones stay."""
        row = spark.createDataFrame([(json.dumps(self.held),)], "model string")
        session.append(row.withColumn("saved_at", F.current_timestamp()), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceModel | None:
        """The newest model under ``path``, if there is one."""
        saved = session.appended(spark, path, "model string, saved_at timestamp")
        newest = saved.agg(F.max_by("model", F.struct("saved_at", "model"))).first()[0]
        return cls(json.loads(newest)) if newest else None


def bin_edges(table: DataFrame, width: int, bins: int = trees.BINS) -> list[list[float]]:
    """Upper edges of all bins but the last, per input, from the quantiles of the fitted rows."""
    shares = F.array(*[F.lit(k / bins) for k in range(1, bins)])
    found = table.where("not held").agg(*[F.percentile_approx(F.col("x")[k], shares, F.lit(10_000)).alias(f"e{k}")
                                          for k in range(width)]).first()
    return [sorted(set(e or [])) for e in found]


def fit_boosted(table: DataFrame, stats: dict, features: Sequence[str], label: str, params: dict, rounds: int = ROUNDS) -> PriceModel:
    """The boosted model of a written fitting table after ``rounds`` trees."""
    fit = {"params": params, "edges": bin_edges(table, len(features)), "trees": [], "errors": [], "rounds": rounds, "patience": rounds}
    learned = lockstep.run(table, len(features), trees.boost, [fit])[0]
    return PriceModel({"features": list(features), "label": label, "stats": stats, "learned": {"trees": learned["trees"]}})


def fit_kernel(table: DataFrame, stats: dict, features: Sequence[str], label: str, params: dict) -> PriceModel:
    """The kernel model of a written fitting table."""
    learned = lockstep.run(table, len(features), kernel.regress, [{"params": params, "landmarks": kernel.landmarks(table)}])[0]
    return PriceModel({"features": list(features), "label": label, "stats": stats, "learned": learned})
