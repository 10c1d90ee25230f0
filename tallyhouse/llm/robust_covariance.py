"""Compute minimum covariance determinant (MCD) estimates for many groups at once, without sampling.

The estimate is the mean and covariance of the fraction of rows whose covariance has the smallest determinant.
Starting from the group's medians, concentration steps (Rousseeuw and Van Driessen, 1999) repeatedly select
the rows nearest to the estimate and refit on them. Each step aggregates moments by group and narrow distance
bucket, so no group has to be sorted or collected, regardless of its size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_list_array
from tallyhouse.llm.tasks import ship_package
from tallyhouse.operators.broadcasts import broadcast_limit
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.scratch import TempParquet, materialize

SUPPORT = 0.75
# A group has converged when a step reduces its log determinant by less than this.
TOLERANCE = 0.005

_BANDS_PER_DOUBLING = 32
_REWEIGHTED_SHARE = 0.975
_NORMAL_IQR = 1.349
_ESTIMATE_SCHEMA = (
    "centre array<double>, whitening array<double>, log_determinant double"
)


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    half, shape = value / 2, dof / 2
    terms = range(int(value) + 50)
    return sum(
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` from the estimate in ``centre`` and ``whitening``."""
    return F.expr(
        " + ".join(f"pow({expr}, 2)" for expr in _whitening_exprs(dimensions))
    )


def adjusted_squared_distance(
    dimensions: int, x_reduction: Column, y_reduction: Column
) -> Column:
    """Return ``squared_distance`` with the last two variances reduced by the given amounts.

    Each reduction must be less than that feature's squared resolution. In whitened coordinates the covariance
    is then the identity except for its last 2x2 block, which is inverted directly.
    """
    *others, x, y = map(F.expr, _whitening_exprs(dimensions))
    a, b, c = (
        F.col("whitening")[dimensions**2 - offset] for offset in (dimensions + 2, 2, 1)
    )
    xx = 1 - a * a * x_reduction
    xy = -a * b * x_reduction
    yy = 1 - b * b * x_reduction - c * c * y_reduction
    return (
        sum(other**2 for other in others)
        + x**2 / xx
        + (y - x * xy / xx) ** 2 / (yy - xy**2 / xx)
    )


def _whitening_exprs(dimensions: int) -> list[str]:
    return [
        " + ".join(
            f"whitening[{i * dimensions + j}] * (vector[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    ]


def for_lookup(
    estimates_df: DataFrame, num_estimates: int, dimensions: int
) -> DataFrame:
    """Add a broadcast hint if the estimates fit the limit. Otherwise Spark shuffles and splits skewed groups."""
    size_bytes = num_estimates * 8 * (dimensions**2 + dimensions + 16)
    return (
        F.broadcast(estimates_df)
        if size_bytes <= broadcast_limit(estimates_df.sparkSession)
        else estimates_df
    )


def minimum_covariance_determinant(
    points_df: DataFrame, resolutions: Sequence[float], support: float = SUPPORT
) -> DataFrame:
    """Estimate ``centre``, ``whitening`` and ``log_determinant`` per ``group`` from (``group``, ``vector``) rows.

    ``whitening`` is the inverse Cholesky factor of the covariance, in row-major order. Each feature's squared
    resolution is added to its variance, so the estimate is defined even for a single row or a constant feature.
    Up to ``1 - support`` of a group may be outliers. Rows in the bucket at the support cutoff split the remaining
    weight equally. The standard reweighting step then refits on all rows within the 97.5% ellipsoid and applies
    a consistency correction for normal data. ``points_df`` is scanned once per step and should be materialized.
    """
    if not 0.5 <= support < 1 or min(resolutions) <= 0:
        raise ValueError(
            "the support must be from 0.5 to below 1, and the resolutions positive"
        )
    ship_package(points_df.sparkSession)
    dimensions = len(resolutions)
    distance = squared_distance(dimensions)
    terms = ["1D", *(f"vector[{i}]" for i in range(dimensions))]
    products = [
        f"{terms[i]} * {terms[j]}"
        for i, j in zip(*np.tril_indices(dimensions + 1), strict=True)
    ]
    moments = F.expr(
        f"array({', '.join(f'sum({product})' for product in products)}) AS moments"
    )
    weighted_moments = F.expr(
        f"array({', '.join(f'sum(weight * moments[{i}])' for i in range(len(products)))}) AS moments"
    )

    group_window = Window.partitionBy("group")
    row_count = F.col("moments")[0]
    preceding_count = F.sum(row_count).over(group_window.orderBy("band")) - row_count
    weight = F.least(
        F.lit(1.0),
        (F.ceil(support * F.sum(row_count).over(group_window)) - preceding_count)
        / row_count,
    )
    bucket = F.floor(_BANDS_PER_DOUBLING * F.log2(distance + 0.01))
    estimate_udf = _make_estimator(resolutions, support)

    def materialize_step(estimates_df: DataFrame) -> TempParquet:
        return TempParquet(
            estimates_df, "estimates", observe={"moving": F.count_if("moving")}
        )

    step = materialize_step(
        _initial_estimate(points_df, resolutions).withColumn("moving", F.lit(True))
    )
    num_groups = step.observed["moving"]
    converged_dfs = [step.rows.filter("false")]
    while step.observed["moving"]:
        step = materialize_step(
            points_df.join(
                for_lookup(
                    step.rows.filter("moving"), step.observed["moving"], dimensions
                ),
                "group",
            )
            .groupBy(
                "group", F.col("log_determinant").alias("before"), bucket.alias("band")
            )
            .agg(moments)
            .withColumn("weight", weight)
            .filter("weight > 0")
            .groupBy("group", "before")
            .agg(weighted_moments)
            .withColumn("estimate", estimate_udf("moments"))
            .selectExpr(
                "group",
                "estimate.*",
                f"before - estimate.log_determinant > {TOLERANCE} AS moving",
            )
        )
        converged_dfs.append(step.rows.filter("NOT moving"))

    reweighted_df = (
        points_df.join(
            for_lookup(union_all(converged_dfs), num_groups, dimensions), "group"
        )
        .filter(distance <= chi_square_quantile(_REWEIGHTED_SHARE, dimensions))
        .groupBy("group")
        .agg(moments)
        .withColumn(
            "estimate", _make_estimator(resolutions, _REWEIGHTED_SHARE)("moments")
        )
    )
    return materialize(reweighted_df.select("group", "estimate.*"), "estimates")


def _initial_estimate(points_df: DataFrame, resolutions: Sequence[float]) -> DataFrame:
    """Compute a diagonal estimate from quartiles. Values are rounded to keep each group's histogram small."""
    quartiles = [
        f"percentile(rint(vector[{i}] / {resolution / 8}D) * {resolution / 8}D, array(0.25, 0.5, 0.75)) AS q{i}"
        for i, resolution in enumerate(resolutions)
    ]
    axes = range(len(resolutions))
    scales = [
        f"1 / hypot((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, {resolutions[i]})"
        for i in axes
    ]
    return (
        points_df.groupBy("group")
        .agg(*map(F.expr, quartiles))
        .selectExpr(
            "group",
            f"array({', '.join(f'q{i}[1]' for i in axes)}) AS centre",
            f"array({', '.join(scales[i] if i == j else '0D' for i in axes for j in axes)}) AS whitening",
            "double('inf') AS log_determinant",
        )
    )


def _make_estimator(
    resolutions: Sequence[float], fraction: float
) -> Callable[[str], Column]:
    """Build a UDF that computes a group's estimate from the moments of its innermost ``fraction`` of rows."""
    dimensions = len(resolutions)
    consistency_factor = fraction / chi_square_cdf(
        chi_square_quantile(fraction, dimensions), dimensions + 2
    )

    def estimate(moments: pa.Array) -> pa.Array:
        num_groups = len(moments)
        sums = np.zeros((num_groups, dimensions + 1, dimensions + 1))
        i, j = np.tril_indices(dimensions + 1)
        sums[:, i, j] = sums[:, j, i] = (
            moments.flatten().to_numpy().reshape(num_groups, len(i))
        )
        means = sums / sums[:, :1, :1]
        centre = means[:, 0, 1:]
        scatter = means[:, 1:, 1:] - centre[:, :, None] * centre[:, None, :]
        covariance = consistency_factor * scatter + np.diag(np.square(resolutions))
        fields = {
            "centre": to_list_array(
                centre.ravel(), np.arange(num_groups + 1) * dimensions
            ),
            "whitening": to_list_array(
                np.linalg.inv(np.linalg.cholesky(covariance)).ravel(),
                np.arange(num_groups + 1) * dimensions**2,
            ),
            "log_determinant": np.linalg.slogdet(covariance).logabsdet,
        }
        return pa.record_batch(fields).to_struct_array()

    return F.arrow_udf(estimate, _ESTIMATE_SCHEMA)
