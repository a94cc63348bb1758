"""Minimum covariance determinant (MCD) estimation for many pools at once, using only DataFrames.

Each concentration step (Rousseeuw and Van Driessen, Technometrics 1999) refits a pool on the
fraction of its points closest to the previous estimate, which lowers the determinant. Pools are
never sorted or collected: moments are aggregated into narrow distance bins, and the closest bins
are summed, with the last one weighted proportionally. A floor on each variance keeps the covariance
non-singular when a feature is nearly constant, and leaves larger variances unchanged.
"""

import math
from collections.abc import Mapping
from itertools import combinations_with_replacement, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    median,
    row_number,
    sqrt,
    when,
)

from tallyhouse.sources.workspace import materialize, replace_materialized

POOL = "pool"
# Estimates are a few hundred bytes each. Above this many pools, use a shuffle join.
BROADCAST_POOLS = 20_000

_BINS_PER_E_FOLD = 32
_NEAREST = 1e-3
_SETTLED = 1e-2


def fit(
    points: DataFrame,
    min_stddevs: Mapping[str, float],
    support: float = 0.75,
    max_steps: int = 20,
) -> DataFrame:
    """Fit one MCD estimate per ``pool``, using the ``support`` fraction of its points.

    ``min_stddevs`` maps each feature column to its minimum standard deviation. Concentration steps
    run from two initial estimates, all points and the median ball (Olive 2004), until no
    log-determinant drops by more than 0.01. The estimate with the lower determinant is returned.
    """
    num_pools = points.select(POOL).distinct().count()
    num_partitions = 1 + num_pools // BROADCAST_POOLS
    estimates = materialize(_starts(points, min_stddevs).repartition(num_partitions))
    for _ in range(max_steps):
        updated = _run_concentration_step(
            _join_estimates(points, estimates, num_pools), min_stddevs, support
        )
        estimates = replace_materialized(estimates, updated.repartition(num_partitions))
        if estimates.filter(col("previous") - col("log_det") > _SETTLED).isEmpty():
            break
    rank = row_number().over(Window.partitionBy(POOL).orderBy("log_det", "start"))
    best = (
        estimates.withColumn("rank", rank)
        .filter("rank = 1")
        .drop("rank", "start", "previous")
    )
    return replace_materialized(estimates, best.repartition(num_partitions))


def with_squared_distances(
    points: DataFrame, estimates: DataFrame, features: list[str]
) -> DataFrame:
    """Add each point's ``squared_distance`` from its pool's estimate, or null if there is none."""
    joined = _join_estimates(points, estimates, estimates.count())
    return _with_mahalanobis_distance(joined, features).select(
        *points.columns, "squared_distance"
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile for ``dof`` degrees of freedom, computed by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return low


def _chi_square_cdf(value: float, dof: int) -> float:
    shape, half_value = dof / 2, value / 2
    total = term = math.exp(
        shape * math.log(half_value) - half_value - math.lgamma(shape + 1)
    )
    for k in count(1):
        term *= half_value / (shape + k)
        if total + term == total:
            return total
        total += term


def _join_estimates(
    points: DataFrame, estimates: DataFrame, num_pools: int
) -> DataFrame:
    use_broadcast = num_pools <= BROADCAST_POOLS
    return points.join(
        broadcast(estimates) if use_broadcast else estimates, POOL, "left"
    )


def _starts(points: DataFrame, min_stddevs: Mapping[str, float]) -> DataFrame:
    # Round to limit the distinct values in the median's aggregation buffer, whatever the pool size.
    medians = [
        (median(F.round(col(name) * 8 / min_stddev)) * min_stddev / 8).alias(
            f"median_{i}"
        )
        for i, (name, min_stddev) in enumerate(min_stddevs.items())
    ]
    moment_sums = [
        F.sum(term).alias(name)
        for name, term in _moment_columns(list(min_stddevs)).items()
    ]
    pool_stats = _with_mean_and_covariance(
        points.groupBy(POOL).agg(*moment_sums, *medians), len(min_stddevs), 1.0
    )
    is_median_ball = col("start") == "median ball"
    centres = {
        f"mean_{i}": when(is_median_ball, col(f"median_{i}")).otherwise(
            col(f"mean_{i}")
        )
        for i in range(len(min_stddevs))
    }
    covariances = {
        f"cov_{i}_{j}": when(is_median_ball, 0.0).otherwise(col(f"cov_{i}_{j}"))
        for i, j in _pairs(len(min_stddevs))
    }
    estimates = pool_stats.withColumn(
        "start", explode(lit(["all points", "median ball"]))
    )
    estimates = estimates.withColumns(
        centres | covariances | {"previous": lit(math.inf)}
    )
    return _with_cholesky_factors(estimates, min_stddevs).withColumn(
        "log_det", lit(math.inf)
    )


def _run_concentration_step(
    joined: DataFrame, min_stddevs: Mapping[str, float], support: float
) -> DataFrame:
    features = list(min_stddevs)
    moments = _moment_columns(list(min_stddevs))
    distance_bin = floor(log(col("squared_distance") + _NEAREST) * _BINS_PER_E_FOLD)
    group_keys = [POOL, "start", "previous"]
    bins = (
        _with_mahalanobis_distance(joined, features)
        .withColumn("previous", col("log_det"))
        .groupBy(*group_keys, distance_bin.alias("bin"))
        .agg(*(F.sum(term).alias(name) for name, term in moments.items()))
    )
    pool_window = Window.partitionBy(POOL, "start")
    support_size = ceil(F.sum("n").over(pool_window) * support)
    preceding_count = F.sum("n").over(pool_window.orderBy("bin")) - col("n")
    moment_sums = (
        bins.withColumn(
            "share", least((support_size - preceding_count) / col("n"), lit(1.0))
        )
        .filter("share > 0")
        .groupBy(*group_keys)
        .agg(*(F.sum(col("share") * col(name)).alias(name) for name in moments))
    )
    # Truncating a normal distribution shrinks its covariance; the consistency factor corrects this.
    dof = len(features)
    squared_radius = chi_square_quantile(support, dof)
    consistency_factor = support / _chi_square_cdf(squared_radius, dof + 2)
    return _with_cholesky_factors(
        _with_mean_and_covariance(moment_sums, dof, consistency_factor), min_stddevs
    )


def _moment_columns(features: list[str]) -> dict[str, Column]:
    columns = [col(name) for name in features]
    return (
        {"n": lit(1.0)}
        | {f"sum_{i}": column for i, column in enumerate(columns)}
        | {f"sum_{i}_{j}": columns[i] * columns[j] for i, j in _pairs(len(columns))}
    )


def _with_mean_and_covariance(
    moment_sums: DataFrame, size: int, scale: float
) -> DataFrame:
    means = [col(f"sum_{i}") / col("n") for i in range(size)]
    covariances = {
        f"cov_{i}_{j}": (col(f"sum_{i}_{j}") / col("n") - means[i] * means[j]) * scale
        for i, j in _pairs(size)
    }
    return moment_sums.withColumns(
        {f"mean_{i}": mean for i, mean in enumerate(means)} | covariances
    )


def _with_cholesky_factors(
    estimates: DataFrame, min_stddevs: Mapping[str, float]
) -> DataFrame:
    """Replace each covariance with its upper Cholesky factor, flooring the diagonal at ``min_stddevs``."""
    size = len(min_stddevs)
    min_diagonal = list(min_stddevs.values())
    for i, j in _pairs(size):
        residual = col(f"cov_{i}_{j}") - sum(
            _root(k, i) * _root(k, j) for k in range(i)
        )
        entry = (
            sqrt(greatest(residual, lit(min_diagonal[i] ** 2)))
            if i == j
            else residual / _root(i, i)
        )
        estimates = estimates.withColumn(f"root_{i}_{j}", entry)
    return estimates.select(
        POOL,
        "start",
        "previous",
        sum(2 * log(_root(i, i)) for i in range(size)).alias("log_det"),
        *(f"mean_{i}" for i in range(size)),
        *(_root(i, j) for i, j in _pairs(size)),
    )


def _with_mahalanobis_distance(joined: DataFrame, features: list[str]) -> DataFrame:
    whitened = [col(f"white_{i}") for i in range(len(features))]
    for i, name in enumerate(features):
        residual = (
            col(name)
            - col(f"mean_{i}")
            - sum(_root(k, i) * whitened[k] for k in range(i))
        )
        joined = joined.withColumn(f"white_{i}", residual / _root(i, i))
    return joined.withColumn(
        "squared_distance", sum(value * value for value in whitened)
    )


def _root(i: int, j: int) -> Column:
    return col(f"root_{i}_{j}")


def _pairs(size: int):
    return combinations_with_replacement(range(size), 2)
