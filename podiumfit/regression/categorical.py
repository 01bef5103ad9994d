"""Linear models with one coefficient per value of categorical columns such as IDs.

One-hot vectors are never materialized. A single pass aggregates the rows by combination of categories, and
all later steps operate on those aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, permutations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from podiumfit.errors import ConfigurationError, EmptyDataError
from podiumfit.functions.names import column, quoted
from podiumfit.operators.cleaning import filter_complete_rows
from podiumfit.operators.skew import HOT_GROUP_ROWS, broadcast_or_salted_join
from podiumfit.regression.backfitting import NumericBlock, Solution, minimize
from podiumfit.regression.model import LinearModel, Settings
from podiumfit.regression.moments import Design
from podiumfit.regression.solver import compute_mean_and_covariance
from podiumfit.regression.sums import estimate_origin
from podiumfit.sources.inline import inline_table
from podiumfit.sources.workspace import materialize

# Relative to the label's standard deviation.
DEFAULT_TOLERANCE = 1e-10


@dataclass(frozen=True)
class _BackfittingProblem:
    """Input tables for :mod:`.backfitting`, without penalties, and the moments of the numeric features and label.

    ``categories`` has the columns of ``terms`` plus ``column_name``, ``category`` (string) and ``n_rows``.
    """

    n_rows: int
    n_categories: int
    mean: np.ndarray
    cov: np.ndarray
    categories: DataFrame
    links: DataFrame

    @property
    def std(self) -> np.ndarray:
        return np.sqrt(np.maximum(np.diag(self.cov), 0))

    def solve(
        self, l1: str, l2: str, numeric: NumericBlock | None, tolerance: float
    ) -> Solution:
        """Solve with the SQL expressions ``l1`` and ``l2`` as penalties, and join the weights to ``categories``."""
        if self.std[-1] == 0:
            return Solution(
                self.categories.withColumn("weight", lit(0.0)),
                0.0,
                np.zeros(len(self.mean) - 1),
            )
        terms = self.categories.selectExpr(
            "* EXCEPT (column_name, category, n_rows)", f"{l1} AS l1", f"{l2} AS l2"
        )
        solution = minimize(terms, self.links, numeric, tolerance * self.std[-1])
        return Solution(
            materialize(self.categories.join(solution.weights, "term")),
            solution.offset,
            solution.numeric_weights,
        )


def _build_category_table(
    group_sums: DataFrame,
    categorical: Sequence[str],
    n_rows: int,
    means: Sequence[float],
) -> DataFrame:
    keys = ", ".join(f"key{position}" for position in range(len(categorical)))
    *feature_exprs, label_expr = (
        f"(sum(sums[{index}]) - sum(n) * {mean!r}D) / {n_rows}"
        for index, mean in enumerate(means)
    )
    aggregations = [
        "sum(n) AS n_rows",
        f"sum(n) / {n_rows} AS share",
        f"{label_expr} AS target",
        f"CAST(array({', '.join(feature_exprs)}) AS array<double>) AS with_features",
        f"int(ceil(count(*) / {HOT_GROUP_ROWS})) AS n_salts",
    ]
    unpivoted = group_sums.selectExpr(
        f"posexplode(array({keys})) AS (position, category)", "n", "sums"
    )
    column_name = array(*map(lit, categorical))[col("position")]
    categories = unpivoted.groupBy("position", "category").agg(
        *map(F.expr, aggregations)
    )
    return categories.withColumns(
        {"column_name": column_name, "term": monotonically_increasing_id()}
    )


def _build_cooccurrence_table(
    group_sums: DataFrame, categories: DataFrame, n_columns: int, n_rows: int
) -> DataFrame:
    if n_columns == 1:
        return inline_table(
            group_sums.sparkSession,
            [],
            "position int, term long, other long, salt int, share double",
        )
    keys = [f"key{position}" for position in range(n_columns)]
    for position, key in enumerate(keys):
        column_categories = categories.filter(col("position") == position)
        term_ids = column_categories.selectExpr(
            f"category AS {key}",
            f"term AS term{position}",
            f"n_salts AS n_salts{position}",
        )
        group_sums = broadcast_or_salted_join(
            group_sums, term_ids, [key], xxhash64(*keys), "inner", size=term_ids.count()
        )
    pairs = [
        f"{a}, term{a}, term{b}, int(pmod(xxhash64(term{a}), n_salts{b}))"
        for a, b in permutations(range(n_columns), 2)
    ]
    unpivoted = group_sums.selectExpr(
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (position, term, other, salt)", "n"
    )
    return materialize(
        unpivoted.groupBy("position", "term", "other", "salt").agg(
            (F.sum("n") / n_rows).alias("share")
        )
    )


def _build_backfitting_problem(
    df: DataFrame, numeric_columns: Sequence[str], categorical: Sequence[str]
) -> _BackfittingProblem | None:
    """Aggregate the complete rows of ``df``, or return None if there are none. The last numeric column is the label."""
    if not categorical:
        raise ConfigurationError("Name at least one categorical column.")
    complete_rows = filter_complete_rows(df, [*numeric_columns, *categorical])
    if (origin := estimate_origin(complete_rows, numeric_columns)) is None:
        return None
    shifted_exprs = [
        f"(double({quoted(name)}) - {value!r}D)"
        for name, value in zip(numeric_columns, origin)
    ]
    sum_exprs = {
        "sums": shifted_exprs,
        "products": [
            f"{a} * {b}" for a, b in combinations_with_replacement(shifted_exprs, 2)
        ],
    }
    keys = [
        column(name).cast("string").alias(f"key{position}")
        for position, name in enumerate(categorical)
    ]
    group_aggs = [
        array(*(F.sum(F.expr(expr)) for expr in exprs)).alias(name)
        for name, exprs in sum_exprs.items()
    ]
    group_sums = materialize(
        complete_rows.groupBy(keys).agg(count("*").alias("n"), *group_aggs)
    )

    global_aggs = [
        array(*(F.sum(col(name)[index]) for index in range(len(exprs))))
        for name, exprs in sum_exprs.items()
    ]
    n_rows, sums, products = group_sums.agg(F.sum("n"), *global_aggs).first()
    categories = materialize(
        _build_category_table(
            group_sums, categorical, n_rows, [total / n_rows for total in sums]
        )
    )
    n_categories = categories.count()
    links = _build_cooccurrence_table(group_sums, categories, len(categorical), n_rows)
    return _BackfittingProblem(
        n_rows,
        n_categories,
        *compute_mean_and_covariance(n_rows, np.array(origin), sums, products),
        categories,
        links,
    )


@dataclass(frozen=True)
class CategoricalModel:
    """A linear model of the numeric features, plus an effect for each category seen in training.

    ``coefficients`` has ``column_name``, ``category`` (string; null for a numeric feature) and ``coefficient``.
    """

    numeric: LinearModel
    categorical: tuple[str, ...]
    coefficients: DataFrame
    n_predictors: int

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add a prediction column. Categories not seen in training have an effect of zero."""
        prediction = self.numeric.prediction()
        predictor_hash = xxhash64(
            *map(column, [*self.numeric.features, *self.categorical])
        )
        for index, name in enumerate(self.categorical):
            effects = self.coefficients.filter(
                (col("column_name") == name) & (col("coefficient") != 0)
            ).select(
                col("category").try_cast(df.schema[name].dataType).alias(name),
                col("coefficient").alias(f"_effect{index}"),
            )
            df = broadcast_or_salted_join(
                df, effects, [name], predictor_hash, size=effects.count()
            )
            prediction += coalesce(f"_effect{index}", lit(0.0))
        return df.withColumn(output, prediction).drop(
            *(f"_effect{i}" for i in range(len(self.categorical)))
        )


def fit_categorical(
    train: DataFrame,
    design: Design,
    categorical: Sequence[str],
    settings: Settings,
    *,
    tolerance: float = DEFAULT_TOLERANCE,
) -> CategoricalModel:
    """Fit the design's features and a 0/1 indicator for every value of the ``categorical`` columns.

    Uses the same objective as :mod:`.solver`. A full set of indicators is collinear with the intercept, so
    ``settings`` must include an intercept and a positive ridge penalty for the optimum to be unique.
    """
    reg_param = float(settings.reg_param)
    l1_ratio = settings.elastic_net_param
    lasso = reg_param * l1_ratio
    ridge = reg_param * (1 - l1_ratio)
    if not (settings.fit_intercept and ridge > 0):
        raise ConfigurationError(
            f"A categorical fit needs an intercept and some ridge penalty: {settings}"
        )
    problem = _build_backfitting_problem(train, design.columns, categorical)
    if problem is None:
        raise EmptyDataError(
            f"The training set is empty: no row has all of {[*design.columns, *categorical]}."
        )
    ridge /= float(problem.std[-1]) or 1
    # A constant predictor has zero gradient, so any penalty keeps its weight at exactly zero.
    scale_sql = (
        "if(share < 1, sqrt(share * (1 - share)), 1)"
        if settings.standardization
        else "1"
    )
    scales = np.where(
        settings.standardization & (problem.std[:-1] > 0), problem.std[:-1], 1.0
    )
    numeric = NumericBlock(
        problem.cov[:-1, :-1] + np.diag(ridge * scales**2),
        problem.cov[:-1, -1],
        lasso * scales,
    )
    l1 = f"if(share < 1, {lasso!r}D * {scale_sql}, 1D)"
    l2 = f"{ridge!r}D * pow({scale_sql}, 2)"
    solution = problem.solve(l1, l2, numeric, tolerance)

    intercept = (
        problem.mean[-1]
        + solution.offset
        - problem.mean[:-1] @ solution.numeric_weights
    )
    model = LinearModel(
        design.features, tuple(solution.numeric_weights.tolist()), float(intercept)
    )
    feature_coefs = [
        (name, None, weight) for name, weight in zip(model.features, model.weights)
    ]
    category_coefs = solution.weights.selectExpr(
        "column_name", "category", "weight AS coefficient"
    )
    coefficients = inline_table(
        train.sparkSession, feature_coefs, category_coefs.schema
    ).union(category_coefs)
    return CategoricalModel(
        model,
        tuple(categorical),
        coefficients,
        len(design.features) + problem.n_categories,
    )


def fit_ratings(
    df: DataFrame,
    label: str,
    categorical: Sequence[str],
    shrinkage: float,
    *,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Rate each category as the mean label plus the category's effect, controlling for the other columns.

    The effects minimise the sum of squared errors on the centred label plus ``shrinkage`` times their sum of
    squares, which is equivalent to adding that many zero-effect rows per category. Output columns:
    ``column_name``, ``category`` (string), ``n_rows`` and ``rating``.
    """
    if not shrinkage > 0:
        raise ConfigurationError(
            f"Ratings are only unique under a positive shrinkage, not {shrinkage}."
        )
    problem = _build_backfitting_problem(df, [label], categorical)
    if problem is None:
        return inline_table(
            df.sparkSession,
            [],
            "column_name string, category string, n_rows bigint, rating double",
        )
    effects = problem.solve(
        "0D", f"{shrinkage / problem.n_rows!r}D", None, tolerance
    ).weights
    rating = col("weight") + float(problem.mean[-1])
    return effects.select("column_name", "category", "n_rows", rating.alias("rating"))
