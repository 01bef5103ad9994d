"""Linear models: hyperparameters, fitting from moments, and scoring DataFrames."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from podiumfit.errors import ConfigurationError
from podiumfit.functions.names import column
from podiumfit.functions.numbers import sum_columns
from podiumfit.operators.cleaning import require_columns
from podiumfit.regression import solver
from podiumfit.regression.moments import Moments
from podiumfit.sources.inline import inline_table

INTERCEPT = "Intercept"
COEFFICIENT_SCHEMA = "position int, feature string, coefficient double"


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters, with the same semantics as in MLlib's ``LinearRegression``.

    ``elastic_net_param`` is 1 for lasso and 0 for ridge. The penalty applies to raw-scale weights
    unless ``standardization`` is set. The intercept is never penalised.
    """

    reg_param: float = 0.0
    elastic_net_param: float = 0.0
    fit_intercept: bool = True
    standardization: bool = False

    def __post_init__(self) -> None:
        if not (0 <= self.reg_param < math.inf and 0 <= self.elastic_net_param <= 1):
            raise ConfigurationError(
                f"reg_param must be at least 0 and elastic_net_param within [0, 1]: {self}"
            )

    def params(self) -> dict[str, float | bool]:
        """Return the settings keyed by MLlib parameter name."""
        return {
            "regParam": float(self.reg_param),
            "fitIntercept": self.fit_intercept,
            "elasticNetParam": float(self.elastic_net_param),
            "standardization": self.standardization,
        }

    def param_texts(self) -> dict[str, str]:
        """Return the settings as strings for logging. Numeric values round-trip exactly."""
        return {name: str(value).lower() for name, value in self.params().items()}


LEAST_SQUARES = Settings()
RIDGE = Settings(reg_param=1.0, elastic_net_param=0.0)
ELASTIC_NET = Settings(reg_param=1.0, elastic_net_param=0.5)
LASSO = Settings(reg_param=1.0, elastic_net_param=1.0)


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one raw-scale weight per feature column."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    def prediction(self) -> Column:
        terms = (
            column(name) * weight for name, weight in zip(self.features, self.weights)
        )
        return sum_columns([lit(self.intercept), *terms])

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Append a prediction column that is null where any feature is null. Raise if a feature column is missing."""
        require_columns(df, self.features)
        return df.withColumn(output, self.prediction())

    def rmse(self, moments: Moments) -> float | None:
        """Compute the root mean squared error from a dataset's moments, or return None if it is empty."""
        if moments.count == 0:
            return None
        moments = moments.select(self.features)
        return math.sqrt(
            solver.mean_squared_error(
                moments.mean, moments.cov, self.intercept, np.array(self.weights)
            )
        )

    def objective(self, train: Moments, settings: Settings) -> float:
        """Compute this model's penalised loss, the objective that :func:`fit` minimises."""
        *feature_std, label_std = train.select(self.features).std
        abs_weights = np.abs(self.weights) * (
            feature_std if settings.standardization else 1.0
        )
        ridge = (
            (abs_weights**2).sum() / (2 * label_std)
            if abs_weights.any() and settings.elastic_net_param < 1
            else 0.0
        )
        penalty = (
            settings.elastic_net_param * abs_weights.sum()
            + (1 - settings.elastic_net_param) * ridge
        )
        return float(self.rmse(train) ** 2 / 2 + settings.reg_param * penalty)

    def coefficients(self) -> list[tuple[int, str, float]]:
        """Return :data:`COEFFICIENT_SCHEMA` rows: the intercept at position 0, then the features in order."""
        terms = [(INTERCEPT, self.intercept), *zip(self.features, self.weights)]
        return [(position, name, value) for position, (name, value) in enumerate(terms)]

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        return inline_table(spark, self.coefficients(), COEFFICIENT_SCHEMA)

    def kept_features(self) -> list[str]:
        """Return the features with non-zero weights."""
        return [
            name for name, weight in zip(self.features, self.weights) if weight != 0
        ]


def fit_many(problems: Sequence[tuple[Moments, Settings]]) -> list[LinearModel]:
    """Fit the exact optimum for each pair of training moments and settings. All must have the same feature count."""
    if not problems:
        return []
    mean = np.array([train.require_rows("training set").mean for train, _ in problems])
    cov = np.array([train.cov for train, _ in problems])
    intercepts, weights = solver.solve(
        mean, cov, *zip(*(astuple(settings) for _, settings in problems))
    )
    return [
        LinearModel(train.design.features, tuple(model_weights), intercept)
        for (train, _), model_weights, intercept in zip(
            problems, weights.tolist(), intercepts.tolist()
        )
    ]


def fit(train: Moments, settings: Settings) -> LinearModel:
    """Fit a model from training moments by exactly minimising the penalised squared error."""
    return fit_many([(train, settings)])[0]
