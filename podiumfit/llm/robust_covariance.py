"""Minimum-covariance-determinant estimates for any number of groups, with built-in functions only.

The estimate of a group is the mean and covariance of the share of its rows that lies closest together. It is found
by the concentration steps of Rousseeuw and Van Driessen (1999): measure every row's distance under the current
estimate, keep the nearest, estimate again. Each step is one aggregation over all rows, which tasks combine before
the shuffle, so a huge group costs no more than its scan. Matrices are flat arrays, row by row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, log

from podiumfit.errors import ConfigurationError
from podiumfit.operators.skew import broadcast_or_salted_join
from podiumfit.sources.workspace import IterationCheckpointer

SUPPORT_FRACTION = 0.75

# Rows are ranked by shells whose squared distances differ by about 6%. The shell at the edge counts in part.
_DISTANCE_BINS_PER_LOG = 16
# A group has settled when a step lowers the logarithm of its determinant by less than this.
_CONVERGENCE_TOLERANCE = 0.02
# The first steps keep only half of the rows, which sheds a cluster of outliers that a larger share would hold on to.
_HALF_SUPPORT_STEPS = 2
_BINS_PER_FLOOR = 4
_NORMAL_IQR = 1.349


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The approximation of Wilson and Hilferty (1931)."""
    variance = 2 / (9 * degrees)
    return (
        degrees
        * NormalDist(1 - variance, math.sqrt(variance)).inv_cdf(probability) ** 3
    )


def _consistency_factor(support: float, width: int) -> float:
    """By how much the covariance of a normal distribution exceeds that of its innermost ``support``."""
    variance = 2 / (9 * (width + 2))
    edge = (chi_square_quantile(support, width) / (width + 2)) ** (1 / 3)
    return support / NormalDist(1 - variance, math.sqrt(variance)).cdf(edge)


def _upper_triangle_indices(width: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(width), 2))


def squared_distance(width: int) -> Column:
    """The squared Mahalanobis distance of the column ``vector`` under the columns ``centre`` and ``precision``."""
    terms = (
        f"{1 + (i != j)} * precision[{i * width + j}] * (vector[{i}] - centre[{i}]) * (vector[{j}] - centre[{j}])"
        for i, j in _upper_triangle_indices(width)
    )
    return expr(f"abs({' + '.join(terms)})")


def _invert_covariances(estimates: DataFrame, width: int) -> DataFrame:
    """Replace ``covariance`` by ``precision`` and ``log_det``, by Gauss-Jordan elimination."""
    pivot = f"s.m[k * {width + 1}]"
    in_row = f"s.m[k * {width} + at % {width}]"
    in_column = f"s.m[at - at % {width} + k]"
    eliminated = f"""aggregate(
        sequence(0, {width - 1}),
        named_struct('m', covariance, 'log_det', 0D),
        (s, k) -> named_struct(
            'm', transform(s.m, (cell, at) -> CASE
                WHEN at = k * {width + 1} THEN 1 / cell
                WHEN at DIV {width} = k THEN cell / {pivot}
                WHEN at % {width} = k THEN -cell / {pivot}
                ELSE cell - {in_column} * {in_row} / {pivot} END),
            'log_det', s.log_det + ln({pivot})))"""
    solved = estimates.withColumn("solved", expr(eliminated))
    return solved.selectExpr(
        "* EXCEPT (covariance, solved)",
        "solved.m AS precision",
        "solved.log_det AS log_det",
    )


def _initial_estimates(
    points: DataFrame, floors: Sequence[float], min_rows: int
) -> DataFrame:
    """Medians and quartile ranges, which outliers cannot drag along, from histograms much finer than the floors."""
    width = len(floors)
    bins = ", ".join(
        f"round(vector[{i}] / {floor / _BINS_PER_FLOOR}D)"
        for i, floor in enumerate(floors)
    )
    binned = points.selectExpr("stratum", f"posexplode(array({bins})) AS (axis, bin)")
    ranked = (
        binned.groupBy(binned.columns)
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY stratum, axis ORDER BY bin) AS reached",
            "sum(count) OVER (PARTITION BY stratum, axis) AS n_rows",
        )
    )

    def quantile(axis: int, share: float) -> str:
        return f"min(if(axis = {axis} AND reached >= {share} * n_rows, bin, NULL)) * {floors[axis] / _BINS_PER_FLOOR}D"

    def variance(axis: int) -> str:
        spread = f"({quantile(axis, 0.75)} - {quantile(axis, 0.25)}) / {_NORMAL_IQR}"
        return f"pow({spread}, 2) + {floors[axis] ** 2}D"

    cells = (
        variance(i) if i == j else "0D" for i in range(width) for j in range(width)
    )
    estimates = (
        ranked.filter(col("n_rows") >= min_rows)
        .groupBy("stratum", "n_rows")
        .agg(
            expr(
                f"array({', '.join(quantile(axis, 0.5) for axis in range(width))}) AS centre"
            ),
            expr(f"array({', '.join(cells)}) AS covariance"),
        )
    )
    return _invert_covariances(estimates, width)


def _concentration_step(
    measured: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """New estimates from the nearest rows, given rows that are joined to their group's estimate."""
    width = len(floors)
    terms = {f"s{i}": f"vector[{i}]" for i in range(width)}
    terms |= {
        f"s{i}_{j}": f"vector[{i}] * vector[{j}]"
        for i, j in _upper_triangle_indices(width)
    }
    shell = F.floor(log(squared_distance(width) + 0.01) * _DISTANCE_BINS_PER_LOG).alias(
        "shell"
    )
    shells = measured.groupBy(
        "stratum", "n_rows", col("log_det").alias("earlier"), shell
    ).agg(
        count("*").alias("n"),
        *(expr(f"sum({term}) AS {name}") for name, term in terms.items()),
    )
    nearer = "sum(n) OVER (PARTITION BY stratum ORDER BY shell) - n"
    weighted = shells.selectExpr(
        "*",
        f"greatest(0D, least(1D, ({support}D * n_rows - ({nearer})) / n)) AS weight",
    )
    means = weighted.groupBy("stratum", "n_rows", "earlier").agg(
        *(expr(f"sum(weight * {name}) / sum(weight * n) AS {name}") for name in terms)
    )
    scale = _consistency_factor(support, width)
    cells = (
        f"{scale}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j}) + {floors[i] ** 2 * (i == j)}D"
        for i in range(width)
        for j in range(width)
    )
    centre = f"array({', '.join(f's{i}' for i in range(width))}) AS centre"
    estimates = means.selectExpr(
        "stratum",
        "n_rows",
        "earlier",
        centre,
        f"array({', '.join(cells)}) AS covariance",
    )
    return _invert_covariances(estimates, width).selectExpr(
        "* EXCEPT (earlier)", f"earlier - log_det < {_CONVERGENCE_TOLERANCE} AS settled"
    )


def fit_robust_covariances(
    points: DataFrame,
    floors: Sequence[float],
    *,
    min_rows: int,
    support: float = SUPPORT_FRACTION,
) -> DataFrame:
    """One row ``(stratum, n_rows, centre, precision, log_det)`` for each stratum of at least ``min_rows`` points.

    ``points`` has a non-null ``stratum``, a finite ``vector``, and a ``key`` that spreads a large stratum over the
    tasks; it is read once per step. The squares of ``floors`` are added to the variances. That keeps a matrix
    invertible when most rows agree in a coordinate, and it bounds the determinant from below, so the steps end.
    """
    if not 0.5 <= support < 1 or min(floors) <= 0:
        raise ConfigurationError(
            "The support must be from 0.5 to below 1, and every floor positive."
        )
    store = IterationCheckpointer(points.sparkSession)
    estimates = store.save(_initial_estimates(points, floors, min_rows))
    n_moving = estimates.count()

    def step(moving: DataFrame, share: float) -> DataFrame:
        return _concentration_step(
            broadcast_or_salted_join(
                points, moving, ["stratum"], "key", "inner", size=n_moving
            ),
            floors,
            share,
        )

    for _ in range(_HALF_SUPPORT_STEPS if n_moving else 0):
        estimates = store.save(step(estimates, 0.5))
    estimates = estimates.withColumns({"log_det": lit(math.inf), "settled": lit(False)})
    while n_moving:
        estimates = store.save(
            step(estimates.filter("NOT settled"), support).unionByName(
                estimates.filter("settled")
            )
        )
        n_moving = estimates.filter("NOT settled").count()
    return estimates.drop("settled")
