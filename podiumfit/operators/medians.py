"""Exact medians and approximate quantiles per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, median, percentile_approx

from podiumfit.operators.joins import null_safe_join
from podiumfit.operators.skew import (
    HOT_GROUP_ROWS,
    partition_by_keys,
    route_by_group_size,
    running_total,
)


def distinct_row_medians(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    *,
    hot_rows: int = HOT_GROUP_ROWS,
    sizes_from: DataFrame | None = None,
) -> DataFrame:
    """Compute ``n_values``, ``least``, ``mean`` and the exact ``median`` of ``value`` over each group's distinct rows.

    Null values are ignored, and all-null groups are omitted. Regular groups use one shuffle for both
    deduplication and the median, with a partition count based on the row count. A hot group is aggregated
    to a histogram and its median is derived from cumulative counts, so no task holds the whole group.
    If given, ``sizes_from`` (a cheaper superset of ``df``) is used for row counts.
    """
    n_rows = (df if sizes_from is None else sizes_from).count()

    def deduplicate_and_project(rows: DataFrame) -> DataFrame:
        return rows.distinct().select(*keys, value.alias("_value"))

    def aggregate_regular(rows: DataFrame) -> DataFrame:
        stats = (
            deduplicate_and_project(partition_by_keys(rows, keys, size=n_rows))
            .groupBy(*keys)
            .agg(
                F.count("_value").alias("n_values"),
                F.min("_value").alias("least"),
                avg("_value").alias("mean"),
                median("_value").alias("median"),
            )
        )
        return stats.filter(col("n_values") > 0)

    def aggregate_hot(rows: DataFrame) -> DataFrame:
        count = col("_copies")
        cumulative_count = col("_through")
        n_values = col("n_values")
        histogram = (
            deduplicate_and_project(rows)
            .groupBy(*keys, "_value")
            .agg(F.count("_value").alias("_copies"))
        )
        cumulative_df = running_total(
            histogram.filter(count > 0), keys, ["_value"], count, "_through"
        )
        totals = cumulative_df.groupBy(*keys).agg(
            F.sum(count).alias("n_values"),
            F.min("_value").alias("least"),
            (F.sum(col("_value").cast("double") * count) / F.sum(count)).alias("mean"),
        )
        spans_midpoint = (2 * cumulative_count >= n_values) & (
            2 * (cumulative_count - count) <= n_values
        )
        median_rows = null_safe_join(cumulative_df, totals, keys).filter(spans_midpoint)
        return median_rows.groupBy(totals.columns).agg(avg("_value").alias("median"))

    return route_by_group_size(
        df,
        keys,
        aggregate_regular,
        aggregate_hot,
        hot_rows=hot_rows,
        sizes_from=sizes_from,
    )


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    probabilities: Mapping[str, float],
    accuracy: int = 1000,
) -> DataFrame:
    """Compute ``n_values`` and approximate quantiles for each group with non-null values.

    ``probabilities`` maps output column names to quantile probabilities. Each quantile is a value from the group with
    a rank error of at most ``n_values / accuracy``. Only small sketches are shuffled, so groups of any size are safe.
    """
    stats = (
        df.select(*keys, value.alias("_value"))
        .groupBy(*keys)
        .agg(
            F.count("_value").alias("n_values"),
            percentile_approx("_value", list(probabilities.values()), accuracy).alias(
                "_quantiles"
            ),
        )
    )
    quantiles = [
        col("_quantiles")[index].alias(name) for index, name in enumerate(probabilities)
    ]
    return stats.filter(col("n_values") > 0).select(*keys, "n_values", *quantiles)
