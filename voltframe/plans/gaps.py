"""Gap filling of hourly grid series, one job per fill rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.operators import fill
from voltframe.plans.ingest import read_grid_exports

SERIES = ["area_code", "signal"]


def interpolate_signal_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line fill of inner gaps; trailing nulls take the last value."""
    return fill.interpolate_linear(read_grid_exports(spark, folder), SERIES, "ts", ["value"])


def forward_fill_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Last known value carried forward (the persistence fill)."""
    return fill.forward_fill(read_grid_exports(spark, folder), SERIES, "ts", ["value"])


def backward_fill_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Next known value carried backward."""
    return fill.backward_fill(read_grid_exports(spark, folder), SERIES, "ts", ["value"])


def impute_signal_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Complete fill: interpolation inside, backward at the start, forward at the end."""
    return fill.impute_gaps(read_grid_exports(spark, folder), SERIES, "ts", ["value"])
