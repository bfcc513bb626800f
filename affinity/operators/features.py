"""Numeric feature exploration: summaries, correlations, quantiles, scatter data.

Feature tables are wide only in a handful of columns; every statistic is a
single aggregation pass (one row per task reaches the shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def valid(c: Column) -> Column:
    """Neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def distinct_points(points: DataFrame, key: str = "point_id") -> DataFrame:
    """One row per point id; copies of a point are identical."""
    return points.dropDuplicates([key])


def feature_summary(points: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(feature, n, n_null, n_nan, mean, stddev, min, max), one row per column.

    All statistics come out of one aggregation over the table, then the wide
    row is turned into one row per feature.
    """
    aggs = []
    for c in cols:
        v = F.when(valid(F.col(c)), F.col(c))
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__n_null"),
            F.count(F.when(F.isnan(F.col(c)), 1)).alias(f"{c}__n_nan"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = points.agg(*aggs)
    stats = ["n", "n_null", "n_nan", "mean", "stddev", "min", "max"]
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), *[F.col(f"{c}__{s}").alias(s) for s in stats])
        for c in cols])
    return wide.select(F.inline(rows)).select(
        "feature", "n", "n_null", "n_nan", "mean",
        F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"), "min", "max")


def feature_correlations(points: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x_name, y_name, n, corr) for every pair x < y, over rows valid in both."""
    aggs = []
    pairs = list(combinations(cols, 2))
    for x, y in pairs:
        both = valid(F.col(x)) & valid(F.col(y))
        xv, yv = F.when(both, F.col(x)), F.when(both, F.col(y))
        aggs += [F.count(xv).alias(f"{x}__{y}__n"), F.corr(xv, yv).alias(f"{x}__{y}__corr")]
    wide = points.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(x).alias("x_name"), F.lit(y).alias("y_name"),
                 F.col(f"{x}__{y}__n").alias("n"), F.col(f"{x}__{y}__corr").alias("corr"))
        for x, y in pairs])
    out = wide.select(F.inline(rows))
    return out.select("x_name", "y_name", "n",
                      F.when((F.col("n") >= 2) & ~F.isnan("corr"), F.col("corr")).alias("corr"))


def approx_feature_quantiles(points: DataFrame, cols: Sequence[str],
                             probabilities: Sequence[float] = QUANTILES,
                             accuracy: int = 10_000) -> DataFrame:
    """(feature, q, n, value): Greenwald-Khanna quantiles of each column's valid values.

    ``percentile_approx`` keeps a bounded sketch per task (accuracy 10,000
    gives a rank error of at most n / 10,000), merged in one aggregation.
    """
    aggs = []
    for c in cols:
        v = F.when(valid(F.col(c)), F.col(c))
        aggs += [F.count(v).alias(f"{c}__n"),
                 F.percentile_approx(v, list(probabilities), accuracy).alias(f"{c}__q")]
    wide = points.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(float(q)).alias("q"),
                 F.col(f"{c}__n").alias("n"), F.get(F.col(f"{c}__q"), i).alias("value"))
        for c in cols for i, q in enumerate(probabilities)])
    return wide.select(F.inline(rows))


def scatter_pairs(points: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(point_id, keep..., x_name, y_name, x, y) for each ordered pair of different
    columns where both values are valid."""
    pairs = F.array(*[
        F.struct(F.lit(x).alias("x_name"), F.lit(y).alias("y_name"),
                 F.col(x).alias("x"), F.col(y).alias("y"))
        for x, y in permutations(cols, 2)])
    exploded = points.select("point_id", *keep, F.inline(pairs))
    return exploded.where(valid(F.col("x")) & valid(F.col("y")))
