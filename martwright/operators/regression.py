"""Least squares regression and correlation, computed from distributed aggregates."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from martwright.sources.storage import materialize

# Relative singular value cutoff below which the scaled normal equations are treated as collinear.
_COLLINEAR = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A linear model with an intercept and one weight per feature, fitted on ``row_count`` rows."""

    intercept: float
    weights: dict[str, float]
    row_count: int

    def predict(self) -> Column:
        """Return the prediction expression, valid on any DataFrame with the feature columns."""
        terms = (col(feature) * weight for feature, weight in self.weights.items())
        return sum(terms, lit(self.intercept))


def least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearFit | None:
    """Fit ordinary least squares on a few non-null features. Return None for empty input.

    Only the cross-product matrix is collected to the driver. With constant or collinear features,
    where MLlib falls back to an iterative approximation, this still returns an exact solution.
    """
    terms = ["1D", *(f"double(`{column}`)" for column in (*features, target))]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = df.selectExpr(
        *(f"sum({terms[i]} * {terms[j]})" for i, j in index_pairs)
    ).first()
    if sums[0] is None:
        return None
    products = np.zeros((len(terms), len(terms)))
    for (i, j), total in zip(index_pairs, sums):
        products[i, j] = products[j, i] = total

    gram = products[:-1, :-1]
    moments = products[:-1, -1]
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1
    scaled_coefs, *_ = np.linalg.lstsq(
        gram / np.outer(scale, scale), moments / scale, rcond=_COLLINEAR
    )
    intercept, *weights = (scaled_coefs / scale).tolist()
    return LinearFit(intercept, dict(zip(features, weights)), int(sums[0]))


def correlate_across_join(
    left: DataFrame, x: str, right: DataFrame, ys: Sequence[str], on: str
) -> DataFrame:
    """Compute the Pearson correlation of ``left.x`` with each of ``right.ys`` over an equi-join.

    Returns one row with ``pair_count`` and a column named after each y, null if either side is
    constant. Values must be non-null. Each side is pre-aggregated by key to avoid join fan-out.
    """

    def aggregate_moments(
        df: DataFrame, columns: Sequence[str], count_column: str
    ) -> DataFrame:
        summaries = (
            struct(
                avg(column).alias("mean"),
                var_pop(column).alias("variance"),
                F.min(column).alias("least"),
                F.max(column).alias("greatest"),
            ).alias(column)
            for column in columns
        )
        return df.groupBy(on).agg(count("*").alias(count_column), *summaries)

    key_stats = aggregate_moments(left, [x], "_left_rows").join(
        aggregate_moments(right, ys, "_right_rows"), on
    )
    key_stats = materialize(key_stats.drop(on), "moments")
    pair_count = col("_left_rows") * col("_right_rows")

    def weighted_mean(expr: Column) -> Column:
        return F.sum(pair_count * expr) / F.sum(pair_count)

    # Center on the overall means to avoid catastrophic cancellation on large, near-constant values.
    means = key_stats.agg(
        *(weighted_mean(col(c)["mean"]).alias(c) for c in (x, *ys))
    ).first()

    def centered_mean(column: str) -> Column:
        return col(column)["mean"] - lit(means[column])

    def stddev(column: str) -> Column:
        varies = F.min(col(column)["least"]) < F.max(col(column)["greatest"])
        return when(
            varies,
            sqrt(weighted_mean(centered_mean(column) ** 2 + col(column)["variance"])),
        )

    coefficients = (
        try_divide(
            weighted_mean(centered_mean(x) * centered_mean(y)), stddev(x) * stddev(y)
        ).alias(y)
        for y in ys
    )
    return key_stats.agg(
        zeroifnull(F.sum(pair_count)).alias("pair_count"), *coefficients
    )
