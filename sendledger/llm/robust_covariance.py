"""Minimum covariance determinant (MCD) estimation for many groups at once, in pure Spark SQL.

The estimate is the mean and covariance of the subset of a group whose covariance has the smallest
determinant. It is approximated by concentration steps (Rousseeuw and Van Driessen, 1999): compute
each point's distance from the current estimate, then refit on the nearest points. Each step is one
pass over the points and produces a few rows per group, regardless of group size.

Points are ``(group, x)`` rows with an array ``x``. They must be scaled so that one unit is the
smallest meaningful spread, since every variance is regularized by adding 1: a feature that is
constant on most points would otherwise make the covariance singular and every deviation infinite.
"""

import math
from itertools import combinations_with_replacement, product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    floor,
    inline,
    least,
    lit,
    log1p,
    median,
    min_by,
    struct,
)

from sendledger.operators.joins import join_lookup
from sendledger.sources.scratch import materialize

SUPPORT_FRACTION = 0.75
REWEIGHTING_QUANTILE = 0.975
MAX_STEPS = 20
CONVERGENCE_TOLERANCE = 0.01
# Distances within about 0.1% count as ties. Points tied at the support cutoff get equal weight.
_TIE_WIDTH = 0.001
_KEYS = ("group", "start")


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-square quantile using the Wilson-Hilferty cube-root transformation."""
    return dof * _wilson_hilferty_normal(dof).inv_cdf(probability) ** 3


def fit_robust_estimates(
    points: DataFrame, dimensions: int, support: float = SUPPORT_FRACTION
) -> DataFrame:
    """Return the ``center`` and ``precision`` (inverse covariance) of the inliers per ``group``.

    Iterates from two initializations, the empirical estimate and the medians with identity
    covariance, until every determinant converges. The better result is then refitted on all of
    its inliers.
    """
    estimates = materialize(_starts(points, dimensions))
    for _ in range(MAX_STEPS):
        estimates = materialize(
            _run_concentration_step(points, estimates, dimensions, support)
        )
        if estimates.filter(
            col("previous") - col("log_det") > CONVERGENCE_TOLERANCE
        ).isEmpty():
            break
    best = estimates.groupBy("group").agg(
        min_by(struct("center", "precision"), struct("log_det", "start")).alias("best")
    )
    inliers = with_distance(
        points, materialize(best.select("group", "best.*")), dimensions
    ).filter(col("distance") <= chi_square_quantile(REWEIGHTING_QUANTILE, dimensions))
    moments = inliers.groupBy("group").agg(*_sum_expressions(_monomials(dimensions)))
    refitted = _estimate_from_moments(moments, dimensions, REWEIGHTING_QUANTILE)
    return materialize(refitted.select("group", "center", "precision"))


def with_distance(
    points: DataFrame, estimates: DataFrame, dimensions: int, how: str = "inner"
) -> DataFrame:
    """Join points to the estimates of their group and add the squared Mahalanobis ``distance``."""
    terms = (
        f"{1 + (i != j)} * precision[{i * dimensions + j}]"
        f" * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    joined = join_lookup(points, estimates, ["group"], how, spread_by=points.columns)
    return joined.withColumn("distance", expr(" + ".join(terms))).drop(
        "center", "precision"
    )


def _starts(points: DataFrame, dimensions: int) -> DataFrame:
    # Round to one decimal place to lower cardinality, which limits the median's memory use.
    medians = array(*(median(F.round(col("x")[i], 1)) for i in range(dimensions)))
    moments = points.groupBy("group").agg(
        medians.alias("medians"), *_sum_expressions(_monomials(dimensions))
    )
    identity = [float(i == j) for i, j in product(range(dimensions), repeat=2)]
    identity_precision = lit(identity).alias("precision")
    initial_estimates = array(
        struct(lit(0).alias("start"), "center", "precision"),
        struct(
            lit(1).alias("start"), col("medians").alias("center"), identity_precision
        ),
    )
    return _estimate_from_moments(moments, dimensions, 1.0).select(
        "group", inline(initial_estimates), lit(math.inf).alias("log_det")
    )


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Aggregate points into narrow distance bins and refit on the nearest ``support`` fraction."""
    monomials = _monomials(dimensions)
    distance_bin = floor(log1p(F.abs("distance")) / _TIE_WIDTH).alias("shell")
    group_window = Window.partitionBy(*_KEYS)
    preceding_count = F.sum("n").over(group_window.orderBy("shell")) - col("n")
    remaining_count = ceil(F.sum("n").over(group_window) * support) - preceding_count
    moments = (
        with_distance(points, estimates, dimensions)
        .groupBy(*_KEYS, col("log_det").alias("previous"), distance_bin)
        .agg(*_sum_expressions(monomials))
        .withColumn("taken", least(remaining_count / col("n"), lit(1.0)))
        .filter("taken > 0")
        .groupBy(*_KEYS, "previous")
        .agg(*_sum_expressions({name: f"{name} * taken" for name in monomials}))
    )
    return _estimate_from_moments(moments, dimensions, support)


def _monomials(dimensions: int) -> dict[str, str]:
    pairs = combinations_with_replacement(range(dimensions), 2)
    return (
        {"n": "1"}
        | {f"sum_{i}": f"x[{i}]" for i in range(dimensions)}
        | {f"sum_{i}_{j}": f"x[{i}] * x[{j}]" for i, j in pairs}
    )


def _sum_expressions(terms: dict[str, str]) -> list[Column]:
    return [expr(f"sum({term}) AS {name}") for name, term in terms.items()]


def _estimate_from_moments(
    moments: DataFrame, dimensions: int, fraction: float
) -> DataFrame:
    """Compute mean, precision and covariance log-determinant from a central ``fraction``'s sums."""
    correction = _consistency_factor(fraction, dimensions)
    center = ", ".join(f"sum_{i} / n" for i in range(dimensions))
    covariance = ", ".join(
        f"{correction}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n + {int(i == j)}"
        for i, j in product(range(dimensions), repeat=2)
    )
    other_cols = [
        name for name in moments.columns if name not in _monomials(dimensions)
    ]
    inverse = _matrix_inverse_sql(f"array({covariance})", dimensions)
    return moments.select(
        *other_cols, expr(f"array({center}) AS center"), expr(f"{inverse} AS inverse")
    ).select(
        *other_cols,
        "center",
        col("inverse.cells").alias("precision"),
        "inverse.log_det",
    )


def _matrix_inverse_sql(matrix: str, size: int) -> str:
    """Build SQL for in-place Gauss-Jordan inversion. The determinant is the product of pivots."""
    row, column = f"int(at / {size})", f"at % {size}"
    pivot = f"m.cells[k * {size + 1}]"
    return f"""aggregate(
        sequence(0, {size - 1}),
        named_struct('cells', {matrix}, 'log_det', 0D),
        (m, k) -> named_struct(
            'cells', transform(m.cells, (cell, at) -> CASE
                WHEN {row} = k AND {column} = k THEN 1 / cell
                WHEN {row} = k THEN cell / {pivot}
                WHEN {column} = k THEN -cell / {pivot}
                ELSE cell - m.cells[{row} * {size} + k] * m.cells[k * {size} + {column}] / {pivot}
            END),
            'log_det', m.log_det + ln({pivot})))"""


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the ratio of a normal distribution's variance to that of its central ``fraction``."""
    if fraction >= 1:
        return 1.0
    cutoff = chi_square_quantile(fraction, dimensions)
    return fraction / _wilson_hilferty_normal(dimensions + 2).cdf(
        math.cbrt(cutoff / (dimensions + 2))
    )


def _wilson_hilferty_normal(dof: int) -> NormalDist:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, math.sqrt(variance))
