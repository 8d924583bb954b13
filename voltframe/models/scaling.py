"""Standardisation with statistics fitted on chosen rows, stored inside saved pipelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_statistics(df: DataFrame, cols: Sequence[str], label: str | None = None) -> dict:
    """Mean and population deviation of each column, plus the row count, in one aggregate.

    A deviation of 0 is replaced by 1, so a constant column is only centred.
    Only these few numbers reach the driver.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in [*cols, *([label] if label else [])]:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first().asDict()
    stats = {"n": int(row["_n"]), "mean": {}, "std": {}}
    for c in [*cols, *([label] if label else [])]:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        stats["mean"][c] = float(m) if m is not None else 0.0
        stats["std"][c] = float(s) if s not in (None, 0.0) else 1.0
    return stats


def z_columns(stats: dict, cols: Sequence[str], prefix: str = "z_") -> list:
    """``(value - mean) / std`` per column, as expressions."""
    return [((F.col(c) - F.lit(stats["mean"][c])) / F.lit(stats["std"][c])).alias(f"{prefix}{c}") for c in cols]


def _lit(x: float) -> str:
    """A double literal that reads back as exactly ``x``."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def _q(c: str) -> str:
    return f"`{c}`"


def scaler_stage(stats: dict, cols: Sequence[str], prefix: str = "z_") -> SQLTransformer:
    """A pipeline stage adding z-scores; a null input takes z = 0 (its fitting mean).

    It also adds ``filled``, the number of inputs that were null.  The
    statistics are literals of the statement, so they are saved and loaded
    with the pipeline.
    """
    parts = [f"coalesce(({_q(c)} - {_lit(stats['mean'][c])}) / {_lit(stats['std'][c])}, 0.0D) AS {_q(prefix + c)}"
             for c in cols]
    filled = " + ".join(f"CAST({_q(c)} IS NULL AS INT)" for c in cols)
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)}, ({filled}) AS filled FROM __THIS__")


def fill_stage(stats: dict, cols: Sequence[str], suffix: str = "_in") -> SQLTransformer:
    """A pipeline stage copying each input with nulls replaced by its fitting mean."""
    parts = [f"coalesce(CAST({_q(c)} AS DOUBLE), {_lit(stats['mean'][c])}) AS {_q(c + suffix)}" for c in cols]
    filled = " + ".join(f"CAST({_q(c)} IS NULL AS INT)" for c in cols)
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)}, ({filled}) AS filled FROM __THIS__")
