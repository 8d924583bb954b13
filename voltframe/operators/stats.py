"""Descriptive statistics over keyed tables, all as distributed aggregates."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.operators import quantiles, ranking

QUARTILES = (0.25, 0.5, 0.75)
#: Terms of the series for the kernels of an interval; what is left out is below 1e-11 of a kernel's height.
TERMS = 14


def stack_columns(df: DataFrame, keys: Sequence[str], cols: Sequence[str], name: str = "column_name",
                  value: str = "value") -> DataFrame:
    """Wide to long: one row per input row and listed column, values cast to double."""
    arr = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])
    return df.select(*keys, F.explode(arr).alias("_kv")).select(*keys, f"_kv.{name}", f"_kv.{value}")


def missing_summary(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Null count (NaN counted as null) and percentage per key and column, ranked most missing first."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull() | F.isnan(c)).alias(c) for c in cols]
    per_key = df.groupBy(*keys).agg(*aggs)
    long = stack_columns(per_key, [*keys, "_rows"], cols, value="missing")
    out = long.select(*keys, "column_name", F.col("missing").cast("long").alias("missing"),
                      F.bround(F.lit(100.0) * F.col("missing") / F.col("_rows"), 2).alias("pct"))
    return ranking.rank_by_score(out, keys, "missing", "column_name")


def describe_columns(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, extremes and linear quartiles of non-null values."""
    long = stack_columns(df, keys, cols).where(F.col("value").isNotNull())
    group = [*keys, "column_name"]
    q = quantiles.exact_quantiles(long, group, "value", QUARTILES, "q").drop("n")
    return (long.groupBy(*group)
                .agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
                     F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
                .join(q, group)
                .select(*keys, "column_name", "n", "mean", "std", "min", F.col("q")[0].alias("q25"),
                        F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max"))


def pearson(a: str, b: str) -> F.Column:
    """Pearson correlation over rows where both are non-null; null when undefined, never an error."""
    sxy = F.regr_sxy(F.col(b), F.col(a))
    sxx = F.regr_sxx(F.col(b), F.col(a))
    syy = F.regr_syy(F.col(b), F.col(a))
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def correlation_matrix(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Correlation of every ordered pair of columns per key, itself included.

    Rows are stacked once per first column, so each group (key, first
    column) computes its row of the matrix with one aggregate per second
    column: the work spreads over len(cols) groups per key and every
    aggregate stays small enough for generated code.  Only pairs with the
    first column not after the second are kept and then mirrored, so
    corr(a, b) = corr(b, a) exactly.
    """
    wide = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols])
    firsts = F.explode(F.array(*[F.struct(F.lit(i).alias("ia"), F.lit(c).alias("col_a"), F.col(c).alias("_a"))
                                 for i, c in enumerate(cols)]))
    long = wide.select(*keys, *cols, firsts.alias("_f")).select(*keys, "_f.*", *cols)
    row = long.groupBy(*keys, "ia", "col_a").agg(*[pearson("_a", b).alias(f"_c{j}") for j, b in enumerate(cols)])
    cells = F.explode(F.array(*[F.struct(F.lit(j).alias("ib"), F.lit(b).alias("col_b"), F.col(f"_c{j}").alias("corr"))
                                for j, b in enumerate(cols)]))
    upper = row.select(*keys, "ia", "col_a", cells.alias("_e")).select(*keys, "ia", "col_a", "_e.*") \
        .where(F.col("ia") <= F.col("ib"))
    mirrored = upper.where(F.col("ia") < F.col("ib")).select(
        *keys, F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "corr")
    return upper.select(*keys, "col_a", "col_b", "corr").unionByName(mirrored)


def target_correlations(df: DataFrame, keys: Sequence[str], cols: Sequence[str], target: str) -> DataFrame:
    """Each column's correlation with the target, ranked highest first, nulls last."""
    aggs = [pearson(c, target).alias(c) for c in cols]
    wide = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols]).groupBy(*keys).agg(*aggs)
    long = stack_columns(wide, keys, cols, value="corr")
    return ranking.rank_by_score(long, keys, "corr", "column_name")


def box_statistics(long: DataFrame, group: Sequence[str], value: str = "value") -> DataFrame:
    """Quartiles and whiskers (furthest values within 1.5 IQR of the box) per group."""
    v = long.where(F.col(value).isNotNull())
    q = (quantiles.exact_quantiles(v, group, value, QUARTILES, "_q")
          .select(*group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                  F.col("_q")[2].alias("q3")))
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    w = (v.join(q, list(group))
          .groupBy(*group)
          .agg(F.min(F.when(F.col(value) >= lo, F.col(value))).alias("whisker_low"),
               F.max(F.when(F.col(value) <= hi, F.col(value))).alias("whisker_high")))
    return q.join(w, list(group))


def equal_width_histogram(df: DataFrame, keys: Sequence[str], value: str, bins: int = 100) -> DataFrame:
    """Counts in ``bins`` equal-width bins from each key's least to greatest value.

    Bin k holds lo + (k-1)w <= v < lo + kw, and the last bin also holds the
    maximum.  When all values are equal the first bin holds them all.  Empty
    bins appear with count 0.
    """
    v = df.where(F.col(value).isNotNull())
    bounds = v.groupBy(*keys).agg(F.min(value).alias("lo"), F.max(value).alias("hi")) \
        .withColumn("w", (F.col("hi") - F.col("lo")) / bins)

    def edge(k):
        return F.col("lo") + (k - 1) * F.col("w")

    guess = F.least(F.greatest(F.floor((F.col(value) - F.col("lo")) / F.col("w")) + 1, F.lit(1)), F.lit(bins))
    placed = v.join(bounds, list(keys)).withColumn("bin", F.when(F.col("w") > 0, guess).otherwise(F.lit(1)))
    wide = F.col("w") > 0
    placed = placed.withColumn("bin", F.when(wide & (F.col("bin") > 1) & (F.col(value) < edge(F.col("bin"))),
                                             F.col("bin") - 1).otherwise(F.col("bin")))
    placed = placed.withColumn("bin", F.when(wide & (F.col("bin") < bins) & (F.col(value) >= edge(F.col("bin") + 1)),
                                             F.col("bin") + 1).otherwise(F.col("bin")))
    counts = placed.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    spine = bounds.select(*keys, "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (spine.join(counts, [*keys, "bin"], "left")
                 .select(*keys, F.col("bin").cast("int").alias("bin"), edge(F.col("bin")).alias("lower"),
                         (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
                         F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def gaussian_density(df: DataFrame, keys: Sequence[str], value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from least to greatest value, per key.

    Bandwidth follows Scott's rule, sd * n^(-1/5).  Values are pooled in
    intervals of about 0.7 bandwidths.  The sum of the kernels of an interval
    is a series in the powers of their distances from its middle (the fast
    Gauss transform), so each interval is described by ``TERMS`` sums and only
    intervals, not values, meet the grid points.  Keys with fewer than two
    values or zero deviation give no rows.
    """
    v = df.where(F.col(value).isNotNull())
    st = (v.groupBy(*keys)
           .agg(F.count(value).alias("n"), F.stddev_samp(value).alias("s"), F.min(value).alias("lo"),
                F.max(value).alias("hi"))
           .where((F.col("n") >= 2) & (F.col("s") > 0))
           .select(*keys, "n", "lo", ((F.col("hi") - F.col("lo")) / (points - 1)).alias("step"),
                   (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h")))
    unit = F.col("h") * math.sqrt(2.0)  # kernels are exp(-t^2) in this unit
    placed = (v.join(st, list(keys)).withColumn("_u", (F.col(value) - F.col("lo")) / unit)
               .withColumn("_cell", F.floor(F.col("_u") * 2)).withColumn("_d", F.col("_u") - (F.col("_cell") + 0.5) / 2))
    powers = [F.sum(F.pow("_d", F.lit(float(k)))) / math.factorial(k) for k in range(TERMS)]
    cells = placed.groupBy(*keys, "n", "lo", "step", "h", "_cell").agg(F.array(*powers).alias("_m"))
    # Coefficients of t^j: each power sum times its Hermite polynomial.
    hermite = [np.polynomial.hermite.herm2poly([0] * k + [1]) for k in range(TERMS)]
    series = F.array(*[sum((F.col("_m")[k] * float(hermite[k][j]) for k in range(j, TERMS, 2)), F.lit(0.0))
                       for j in reversed(range(TERMS))])
    met = (cells.select(*keys, "n", "lo", "step", "h", "_cell", series.alias("_series"),
                        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
                .withColumn("x", F.col("lo") + (F.col("point") - 1) * F.col("step"))
                .withColumn("_t", (F.col("x") - F.col("lo")) / unit - (F.col("_cell") + 0.5) / 2)
                .withColumn("_near", F.abs("_t") < 8))
    kernels = F.exp(-F.col("_t") * F.col("_t")) * F.aggregate("_series", F.lit(0.0), lambda total, c: total * F.col("_t") + c)
    density = F.sum(F.when(F.col("_near"), kernels).otherwise(0.0)) / (F.first("n") * F.first("h") * math.sqrt(2.0 * math.pi))
    return (met.groupBy(*keys, "point").agg(F.first("x").alias("x"), density.alias("density"))
               .select(*keys, F.col("point").cast("int").alias("point"), "x", "density"))
