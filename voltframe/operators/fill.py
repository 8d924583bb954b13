"""Gap filling along each keyed series, by row position.

Positions count rows, not hours.  Every fill uses running windows only:
the previous known value comes from an ascending running frame and the
next known value from a descending running frame, which avoids frames that
end at ``unboundedFollowing`` (quadratic in the partition length).
Windows partition by the series keys, so each task sorts one bounded
series, however many series there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _known(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], want_prev: bool,
           want_next: bool) -> DataFrame:
    asc = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    desc = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    run_asc = asc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_desc = desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = {c: F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(c).alias("v"))) for c in cols}
    out = df.withColumn("_pos", F.row_number().over(asc))
    # One select per direction: the series is then sorted once each way, not twice for every column.
    if want_prev:
        out = out.select("*", *[F.last(k, ignorenulls=True).over(run_asc).alias(f"_prev_{c}") for c, k in known.items()])
    if want_next:
        out = out.select("*", *[F.last(k, ignorenulls=True).over(run_desc).alias(f"_next_{c}") for c, k in known.items()])
    return out


def _line(c: str) -> F.Column:
    p, n = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
    return p.v + (n.v - p.v) * (F.col("_pos") - p.p) / (n.p - p.p)


def _finish(df: DataFrame, original: Sequence[str], cols: Sequence[str], expr) -> DataFrame:
    return df.select(*[expr(c).alias(c) if c in cols else F.col(c) for c in original])


def interpolate_linear(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """Straight-line fill by position between known neighbours, with no gap limit.

    Leading nulls stay null; trailing nulls take the last known value.
    """
    k = _known(df, keys, order, cols, True, True)
    return _finish(k, df.columns, cols, lambda c: F.coalesce(F.col(c), _line(c), F.col(f"_prev_{c}").v))


def forward_fill(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """Each null takes the nearest earlier known value."""
    k = _known(df, keys, order, cols, True, False)
    return _finish(k, df.columns, cols, lambda c: F.coalesce(F.col(c), F.col(f"_prev_{c}").v))


def backward_fill(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """Each null takes the nearest later known value."""
    k = _known(df, keys, order, cols, False, True)
    return _finish(k, df.columns, cols, lambda c: F.coalesce(F.col(c), F.col(f"_next_{c}").v))


def impute_gaps(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """Interpolates inner gaps, fills the start backward and the end forward.

    A series with no known value stays null.
    """
    k = _known(df, keys, order, cols, True, True)
    return _finish(k, df.columns, cols, lambda c: F.coalesce(
        F.col(c), _line(c), F.col(f"_prev_{c}").v, F.col(f"_next_{c}").v))
