"""Ordering, edge rows and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def edge_rows(df: DataFrame, keys: Sequence[str], order: str, n: int, last: bool = True,
              position: str = "position") -> DataFrame:
    """The first or last ``n`` rows of each key by ``order``, numbered from 1 at the edge.

    The limit is the feature (a preview, or the tail used to tune a learner).
    """
    o = F.col(order).desc() if last else F.col(order).asc()
    w = Window.partitionBy(*keys).orderBy(o)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)


def rank_by_score(df: DataFrame, keys: Sequence[str], score: str, name: str, ascending: bool = False,
                  rank: str = "rank") -> DataFrame:
    """Rank within each key by score (nulls last), then by name ascending, from 1."""
    s = F.col(score).asc_nulls_last() if ascending else F.col(score).desc_nulls_last()
    w = Window.partitionBy(*keys).orderBy(s, F.col(name).asc())
    return df.withColumn(rank, F.row_number().over(w))
