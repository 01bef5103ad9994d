"""Ranking and top-N operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from podiumfit.operators.skew import HOT_GROUP_ROWS, route_by_group_size, running_total


def top_n_rows(df: DataFrame, order: Sequence[str], n: int = 20) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with a leading ``row_no``. Each task emits only its local top ``n``."""
    row_no = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_no.alias("row_no"), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, with their rank in ``place``.

    Spark limits each group to ``n`` rows per task before the shuffle, so hot groups need no special handling.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= n)


def add_ranks(
    df: DataFrame,
    keys: Sequence[str],
    orders: Mapping[str, Sequence[str]],
    *,
    hot_rows: int = HOT_GROUP_ROWS,
    sizes_from: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group for each entry of ``orders`` (output column: sort columns)."""

    def rank_small_groups(rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        return rows.withColumns(
            {
                name: row_number().over(window.orderBy(*order))
                for name, order in orders.items()
            }
        )

    def rank_large_groups(rows: DataFrame) -> DataFrame:
        for name, order in orders.items():
            rows = running_total(rows, keys, order, lit(1), name).withColumn(
                name, col(name).cast("int")
            )
        return rows

    return route_by_group_size(
        df,
        keys,
        rank_small_groups,
        rank_large_groups,
        hot_rows=hot_rows,
        sizes_from=sizes_from,
    )
