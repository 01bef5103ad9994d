"""Regression diagnostics computed from moments: standard errors, correlations and collinearity."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from podiumfit.errors import FitError
from podiumfit.functions.names import quoted
from podiumfit.regression.model import LEAST_SQUARES, LinearModel, fit
from podiumfit.regression.moments import Moments

_COLLINEAR_EIGENVALUE = 1e-13
_ZERO_TOLERANCE = 1e-9


def _inverse_correlation(moments: Moments) -> np.ndarray:
    std = moments.std[:-1]
    if constant_features := [
        name for name, value in zip(moments.design.features, std) if value == 0
    ]:
        raise FitError(
            f"The features {constant_features} are constant, so their coefficients are not determined."
        )
    correlation = moments.cov[:-1, :-1] / np.outer(std, std)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEAR_EIGENVALUE:
        raise FitError(
            "The features are collinear, so their coefficients are not determined."
        )
    return np.linalg.inv(correlation)


def _degrees_of_freedom(train: Moments) -> int:
    n_coefficients = len(train.design.columns)
    if train.require_rows("training set").count <= n_coefficients:
        raise FitError(
            f"The error variance needs more than {n_coefficients} training rows; there are {train.count}."
        )
    return train.count - n_coefficients


def with_influence(df: DataFrame, train: Moments) -> DataFrame:
    """Add ``residual``, ``leverage``, ``cooks_distance`` and ``is_influential`` to the rows summarised by ``train``.

    Leverage is derived from the Mahalanobis distance, so this is a projection without a shuffle. A row is
    influential if its Cook's distance exceeds 4 / n. ``cooks_distance`` and ``is_influential`` are null if the
    fit is exact or the row alone determines a coefficient (leverage of 1).
    """
    dof = _degrees_of_freedom(train)
    n_coefficients = len(train.design.columns)
    whitening = np.linalg.cholesky(_inverse_correlation(train)).T / train.std[:-1]
    model = fit(train, LEAST_SQUARES)
    variance = model.rmse(train) ** 2 * train.count / dof
    centred_exprs = [
        f"({quoted(name)} - {mean!r}D)"
        for name, mean in zip(train.design.columns, train.mean.tolist())
    ]

    def build_weighted_sum(factors: list[float]) -> str:
        return (
            "("
            + " + ".join(
                f"{factor!r}D * {expr}" for factor, expr in zip(factors, centred_exprs)
            )
            + ")"
        )

    squared_distance = " + ".join(
        f"pow({build_weighted_sum(axis)}, 2)" for axis in whitening.tolist()
    )
    residual = f"{centred_exprs[-1]} - {build_weighted_sum(model.weights)}"
    leverage = f"least((1 + {squared_distance}) / {train.count}, 1D)"
    cooks_distance = (
        f"pow(residual / (1 - leverage), 2) * leverage / {n_coefficients * variance!r}D"
    )
    is_defined = lit(variance >= _ZERO_TOLERANCE) & (
        1 - col("leverage") >= _ZERO_TOLERANCE
    )
    return (
        df.withColumns({"residual": F.expr(residual), "leverage": F.expr(leverage)})
        .withColumn("cooks_distance", when(is_defined, F.expr(cooks_distance)))
        .withColumn("is_influential", col("cooks_distance") > 4 / train.count)
    )


def fit_with_standard_errors(train: Moments) -> tuple[LinearModel, list[float]]:
    """Return the ordinary least-squares model and the standard errors of its intercept and weights, in that order."""
    dof = _degrees_of_freedom(train)
    std, mean = train.std[:-1], train.mean[:-1]
    precision = _inverse_correlation(train) / np.outer(std, std)
    model = fit(train, LEAST_SQUARES)
    variance_factors = np.append(1 + mean @ precision @ mean, np.diag(precision))
    return model, (model.rmse(train) * np.sqrt(variance_factors / dof)).tolist()


def compute_pairwise_statistics(
    moments: Moments,
) -> list[tuple[str, str, float | None, float | None]]:
    """Return the sample covariance and Pearson correlation (None if undefined) of each column pair, label first."""
    design, std = moments.design, moments.std
    statistics = []
    for first, second in combinations((design.label, *design.features), 2):
        i = design.columns.index(first)
        j = design.columns.index(second)
        covariance = (
            float(moments.cov[i, j] * moments.count / (moments.count - 1))
            if moments.count > 1
            else None
        )
        has_variance = std[i] > 0 and std[j] > 0
        correlation = (
            float(np.clip(moments.cov[i, j] / std[i] / std[j], -1, 1))
            if has_variance
            else None
        )
        statistics.append((first, second, covariance, correlation))
    return statistics


def variance_inflation(
    moments: Moments,
) -> list[tuple[str, float | None, float | None]]:
    """Regress each feature on the others and return its R-squared and VIF, ``1 / (1 - R-squared)``."""
    report = []
    for feature, std in zip(moments.design.features, moments.std):
        auxiliary_moments = moments.select(
            [other for other in moments.design.features if other != feature],
            label=feature,
        )
        unexplained = (
            float(fit(auxiliary_moments, LEAST_SQUARES).rmse(auxiliary_moments) / std)
            ** 2
            if std
            else None
        )
        report.append(
            (
                feature,
                1 - unexplained if std else None,
                1 / unexplained if unexplained else None,
            )
        )
    return report
