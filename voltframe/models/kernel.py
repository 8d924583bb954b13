"""Support-vector regression with a Gaussian kernel on landmark rows.

An exact solver needs the kernel of every pair of rows.  Here the function is
a weighted sum of kernels at a bounded number of landmark rows chosen from the
data.  It minimises the usual loss: residuals count only beyond epsilon, times
the penalty C, plus the function's own norm.  Each step replaces both sides of
that tube by parabolas that touch them, so it needs only sums of products over
the rows and never makes the loss worse.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from voltframe.models.lockstep import Rows

LANDMARKS, STEPS = 128, 40
KERNEL_PARAMS = {"c": 1.0, "epsilon": 0.1, "gamma": 1.0 / 19.0}


def landmarks(table: DataFrame, most: int = LANDMARKS) -> list[list[float]]:
    """Inputs of up to ``most`` fitted rows of a fitting table, the same ones on every run."""
    return [r["x"] for r in table.where("not held").select("mixed", "x").distinct().orderBy("mixed").limit(most).collect()]


def kernel(x: np.ndarray, at: np.ndarray, gamma: float) -> np.ndarray:
    """Gaussian kernel of rows and landmarks, plus one for a constant."""
    away = (x ** 2).sum(axis=1)[:, None] + (at ** 2).sum(axis=1) - 2 * x @ at.T
    return np.exp(-gamma * np.maximum(away, 0)) + 1


def predict(model: dict, x: np.ndarray) -> np.ndarray:
    return kernel(x, np.array(model["landmarks"]), model["gamma"]) @ np.array(model["weights"])


def regress(rows: Rows, fit: dict) -> Iterator:
    """Weights of the landmarks for ``fit["params"]``, and the mean absolute error of the held rows if there are any."""
    p, at = fit["params"], np.array(fit["landmarks"])
    own = kernel(at, at, p["gamma"]) + 1e-8 * np.eye(len(at))
    every = kernel(rows.x, at, p["gamma"])
    fitted, y = every[~rows.held], rows.y[~rows.held]
    weights = np.zeros(len(at))
    for _ in range(fit.get("steps", STEPS)):
        away = y - fitted @ weights
        above, below = (np.maximum(np.abs(side - p["epsilon"]), 1e-4) for side in (away, -away))
        bend = 1 / above + 1 / below
        target = y - ((p["epsilon"] - above) / above - (p["epsilon"] - below) / below) / bend
        bent = fitted * (p["c"] / 2 * bend)[:, None]
        sums = yield np.hstack([bent.T @ fitted, (bent.T @ target)[:, None]])
        after = np.linalg.solve(own + sums[:, :-1], sums[:, -1])
        settled = np.abs(after - weights).max() < 1e-7 * (1 + np.abs(after).max())
        weights = after
        if settled:
            break
    off, n = yield np.array([np.abs(rows.y - every @ weights)[rows.held].sum(), rows.held.sum()], float)
    return {"landmarks": fit["landmarks"], "gamma": p["gamma"], "weights": weights.tolist(), "errors": [float(off / n)] if n else []}
