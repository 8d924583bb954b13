"""Walking forward month by month: does refitting the ridge model pay?

All that a ridge model needs to know of its rows are sums of products.  They
are taken per month in one pass; running totals over the months then give the
model of every month without reading the rows again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.functions import times
from voltframe.models import scaling
from voltframe.plans import hourly
from voltframe.sources.tables import Tables

ALPHA = 1.0


def monthly_moments(rows: DataFrame, stats: dict, features: Sequence[str], label: str) -> dict[dt.date, np.ndarray]:
    """Per month, the sums of products of (1, features, label), all shifted and scaled alike by ``stats``."""
    names = [*features, label]
    z = [F.lit(1.0)] + [(F.col(c) - F.lit(stats["mean"][c])) / F.lit(stats["std"][c]) for c in names]
    pairs = [(i, j) for i in range(len(z)) for j in range(i, len(z))]
    found = rows.groupBy("month_start").agg(F.array(*[F.sum(z[i] * z[j]) for i, j in pairs]).alias("sums")).collect()
    out = {}
    for r in found:
        m = np.zeros((len(z), len(z)))
        for (i, j), value in zip(pairs, r["sums"]):
            m[i, j] = m[j, i] = value
        out[r["month_start"]] = m
    return out


def ridge_from_moments(m: np.ndarray, alpha: float = ALPHA) -> tuple[float, np.ndarray]:
    """Intercept and weights of the ridge model on z-scores of the rows summed in ``m``, for their unscaled values."""
    n, mean = m[0, 0], m[0, 1:] / m[0, 0]
    spread = m[1:, 1:] - n * np.outer(mean, mean)
    deviation = np.sqrt(np.maximum(np.diag(spread)[:-1] / n, 0))
    varies = deviation > 1e-6  # a constant column gets no weight
    scale = np.where(varies, deviation, 1.0)
    z = spread[:-1, :-1] / np.outer(scale, scale)
    z[~varies] = z[:, ~varies] = 0
    weights = np.linalg.solve(z + alpha * np.eye(len(z)), np.where(varies, spread[:-1, -1] / scale, 0)) / scale
    return float(mean[-1] - weights @ mean[:-1]), weights


def monthly_models(moments: dict[dt.date, np.ndarray], first: dt.date) -> list[tuple[dt.date, int, float, list[float]]]:
    """Month, number of fitting rows, intercept and weights of the model fitted on all earlier months, from ``first`` on."""
    out = []
    for month in sorted({first, *(m for m in moments if m >= first)}):
        earlier = [m for when, m in moments.items() if when < month]
        if earlier:
            total = np.sum(earlier, axis=0)
            intercept, weights = ridge_from_moments(total)
            out.append((month, int(round(total[0, 0])), intercept, weights.tolist()))
    return out


def monthly_backtest(rows: DataFrame, first: dt.date, features: Sequence[str] = tuple(hourly.FEATURES),
                     label: str = hourly.LABEL) -> DataFrame:
    """Error per area and month of a model refitted every month and of the one fitted for ``first``.

    ``rows`` has area_code, month_start, the features and the label.
    """
    stats = scaling.fit_statistics(rows, features, label)
    models = monthly_models(monthly_moments(rows, stats, features, label), first)
    fixed = next((m[2:] for m in models if m[0] == first), (None, None))
    table = rows.sparkSession.createDataFrame([(*m, *fixed) for m in models], "month_start date, fit_rows long, intercept double, "
                                              "weights array<double>, fixed_intercept double, fixed_weights array<double>")
    z = {c: (F.col(c) - F.lit(stats["mean"][c])) / F.lit(stats["std"][c]) for c in [*features, label]}

    def error(intercept: str, weights: str):
        predicted = sum((F.col(weights)[i] * z[f] for i, f in enumerate(features)), F.col(intercept))
        return F.avg(F.abs(z[label] - predicted)) * F.lit(stats["std"][label])

    return (rows.join(table, "month_start").groupBy("area_code", F.col("month_start").alias("month"))
            .agg(F.count("*").alias("rows"), F.first("fit_rows").alias("fit_rows"), error("intercept", "weights").alias("mae_refit"),
                 error("fixed_intercept", "fixed_weights").alias("mae_fixed")))


def backtest_monthly_refits(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly refits of the ridge price model against one that is never refitted, from the validation start on."""
    zones = Tables(spark, folder).areas.select("area_code", "tz")
    rows = hourly.feature_table(spark, folder).join(zones, "area_code").withColumn(
        "month_start", F.trunc(times.local_date("ts", "tz"), "month"))
    return monthly_backtest(rows, dt.date.fromisoformat(hourly.VALIDATION_START))
