"""Aligning keyed series on time: pivots, equi-joins, spines and fallbacks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Grid signal columns, in the order the hourly table lays them out.
GRID_SIGNALS = ["nuclear_mw", "wind_forecast_72h_mw", "consumption_forecast_72h_mw",
                "solar_forecast_72h_mw", "total_production_forecast_72h_mw"]
MODEL_GRID_SIGNALS = GRID_SIGNALS[:4]


def pivot_signals(long: DataFrame, keys: Sequence[str], name: str, value: str,
                  names: Sequence[str]) -> DataFrame:
    """Long ``(keys, name, value)`` rows to one column per listed name.

    The names are listed, so Spark plans a single aggregation without first
    scanning for distinct values.  Rows are expected unique per key and
    name; a listed name that never occurs gives an all-null column.
    """
    return long.groupBy(*keys).pivot(name, list(names)).agg(F.first(value))


def align_inner(keys: Sequence[str], *frames: DataFrame) -> DataFrame:
    """Times present in every frame; duplicate times fan out as in any equi-join."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, list(keys), "inner")
    return out


def enrich_left(base: DataFrame, keys: Sequence[str], *frames: DataFrame) -> DataFrame:
    """Adds columns of other frames without losing base rows."""
    out = base
    for f in frames:
        out = out.join(f, list(keys), "left")
    return out


def combine_first(primary: DataFrame, fallback: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union of rows and columns where a non-null primary cell wins over the fallback."""
    p_cols = [c for c in primary.columns if c not in keys]
    f_cols = [c for c in fallback.columns if c not in keys]
    p = primary.select(*keys, *[F.col(c).alias(f"_p_{c}") for c in p_cols])
    f = fallback.select(*keys, *[F.col(c).alias(f"_f_{c}") for c in f_cols])
    joined = p.join(f, list(keys), "full")
    cols = []
    for c in dict.fromkeys(p_cols + f_cols):
        if c in p_cols and c in f_cols:
            cols.append(F.coalesce(f"_p_{c}", f"_f_{c}").alias(c))
        elif c in p_cols:
            cols.append(F.col(f"_p_{c}").alias(c))
        else:
            cols.append(F.col(f"_f_{c}").alias(c))
    return joined.select(*keys, *cols)
