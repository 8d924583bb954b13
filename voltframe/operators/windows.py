"""Row-offset features along each keyed series: lags, delays and rolling means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: str = "ts") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def lag_features(df: DataFrame, keys: Sequence[str], col: str, lags: Sequence[int] = (24, 168),
                 order: str = "ts") -> DataFrame:
    """Adds ``<col>_lag_<n>``: the value ``n`` rows earlier in the series."""
    w = series_window(keys, order)
    for n in lags:
        df = df.withColumn(f"{col}_lag_{n}", F.lag(col, n).over(w))
    return df


def delay_signal(df: DataFrame, keys: Sequence[str], col: str, rows: int = 72, order: str = "ts") -> DataFrame:
    """Replaces ``col`` with its value ``rows`` rows earlier."""
    return df.withColumn(col, F.lag(col, rows).over(series_window(keys, order)))


def rolling_mean(df: DataFrame, keys: Sequence[str], cols: Sequence[str], n: int = 6, order: str = "ts",
                 names: Sequence[str] | None = None) -> DataFrame:
    """Trailing mean of the current and ``n - 1`` previous rows; null unless all ``n`` are known."""
    frame = series_window(keys, order).rowsBetween(1 - n, Window.currentRow)
    for c, name in zip(cols, names or [f"{c}_roll_{n}" for c in cols]):
        df = df.withColumn(name, F.when(F.count(c).over(frame) == n, F.avg(c).over(frame)))
    return df
