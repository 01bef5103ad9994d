"""Moments for any number of groups, stored as a DataFrame with ``n_rows``, ``mean`` and the flattened ``cov``."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from podiumfit.operators.cleaning import filter_complete_rows
from podiumfit.operators.skew import running_totals
from podiumfit.regression.model import Settings
from podiumfit.regression.moments import Design, Moments
from podiumfit.regression.solver import as_matrix, compute_mean_and_covariance, solve
from podiumfit.regression.sums import SUM_COLUMNS, compute_group_sums
from podiumfit.sources.inline import inline_table
from podiumfit.sources.workspace import materialize

MOMENTS_SCHEMA = "part bigint, n_rows bigint, mean array<double>, cov array<double>"


def compute_moments_by_part(df: DataFrame, design: Design) -> DataFrame:
    """Compute the moments of the complete rows, grouped by the integer column ``part``."""

    def sums_to_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            count, *sums = (batch[name] for name in SUM_COLUMNS)
            mean, cov = compute_mean_and_covariance(
                count.to_numpy(), *map(as_matrix, sums)
            )
            moments = {"mean": list(mean), "cov": list(cov.reshape(len(batch), -1))}
            yield pa.record_batch({"part": batch["part"], "n_rows": count, **moments})

    complete_df = filter_complete_rows(
        df.withColumn("part", col("part").cast("bigint")), design.columns
    )
    return compute_group_sums(complete_df, design.columns, ["part"]).mapInArrow(
        sums_to_moments, MOMENTS_SCHEMA
    )


def _mean_offsets_sql(origin: list[float]) -> list[str]:
    return [f"(mean[{index}] - {value!r}D)" for index, value in enumerate(origin)]


def _product_sum_sql(offsets: list[str], i: int, j: int) -> str:
    return f"n_rows * (cov[{i * len(offsets) + j}] + {offsets[i]} * {offsets[j]})"


def pooled(moments_df: DataFrame, design: Design) -> Moments:
    """Pool the moments of all parts, using two passes to avoid precision loss when the means are far from zero."""
    n_cols = len(design.columns)
    moments_df = moments_df.filter("n_rows > 0")
    # Clamp each mean so that rounding cannot change it for a constant column.
    part_means = (f"mean[{index}]" for index in range(n_cols))
    mean_exprs = (
        f"least(greatest(sum(n_rows * {x}) / sum(n_rows), min({x})), max({x}))"
        for x in part_means
    )
    count, *mean = moments_df.selectExpr("sum(n_rows)", *mean_exprs).first()
    if not count:
        return Moments.empty(design)
    pairs = map(sorted, product(range(n_cols), repeat=2))
    cov_exprs = (
        f"sum({_product_sum_sql(_mean_offsets_sql(mean), i, j)}) / {count}"
        for i, j in pairs
    )
    return Moments(
        design,
        count,
        np.array(mean),
        np.reshape(moments_df.selectExpr(*cov_exprs).first(), (n_cols, n_cols)),
    )


def fit_expanding_window(moments_df: DataFrame, settings: Settings) -> DataFrame:
    """For each part after the first, fit a model on all preceding parts. Fitting runs on the executors.

    Output columns: ``part``, ``n_train``, ``n_test`` (the part's row count) and ``model`` (intercept, then weights).
    """
    schema = "part bigint, n_train bigint, n_test bigint, model array<double>"
    moments_df = materialize(moments_df.filter("part IS NOT NULL"))
    if (first_part := moments_df.orderBy("part").first()) is None:
        return inline_table(moments_df.sparkSession, [], schema)
    # Every training set includes the first part, so centring on its mean avoids catastrophic cancellation.
    origin = np.array(first_part.mean)
    offsets = _mean_offsets_sql(first_part.mean)
    hyperparams = astuple(settings)
    sums = {f"sum{i}": f"n_rows * {offset}" for i, offset in enumerate(offsets)}
    products = {
        f"sum{i}_{j}": _product_sum_sql(offsets, i, j)
        for i, j in combinations_with_replacement(range(len(offsets)), 2)
    }
    sum_exprs = {
        name: F.expr(expr)
        for name, expr in {"n_train": "n_rows", **sums, **products}.items()
    }
    cumulative_df = running_totals(
        moments_df, [], ["part"], sum_exprs, inclusive=False
    ).filter("n_train > 0")

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            totals = (as_matrix(batch[name]) for name in ("sums", "products"))
            moments = compute_mean_and_covariance(
                batch["n_train"].to_numpy(), origin, *totals
            )
            models = pa.array(list(np.column_stack(solve(*moments, *hyperparams))))
            yield batch.select(["part", "n_train", "n_test"]).append_column(
                "model", models
            )

    array_cols = [array(*sums).alias("sums"), array(*products).alias("products")]
    return cumulative_df.select(
        "part", "n_train", col("n_rows").alias("n_test"), *array_cols
    ).mapInArrow(fit_batches, schema)
