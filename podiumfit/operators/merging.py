"""Merge operators: deduplicate by version, detect new rows and apply a change data feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from podiumfit.operators.joins import null_safe_join


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``version_columns``.

    Spark applies the top-1 limit within each task before the shuffle, so hot keys add no extra cost.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, version_columns))
    return (
        df.withColumn("_age", row_number().over(window))
        .filter(col("_age") == 1)
        .drop("_age")
    )


def get_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing_df``. Null equals null and NaN equals NaN."""
    return null_safe_join(
        df.distinct(), existing_df.select(df.columns), df.columns, "left_anti"
    )


def apply_changes(
    base: DataFrame,
    changes: DataFrame,
    key: str,
    version_columns: Sequence[str],
    deleted: str,
) -> DataFrame:
    """Upsert or delete rows of ``base`` using the latest change for each key.

    Changes contain full rows, so duplicates and arrival order do not matter. Their ``version_columns`` are kept
    in the result and are null for unchanged rows. ``base`` is never sorted or grouped.
    """
    latest_changes = get_latest_rows(changes, [key], version_columns)
    unchanged_df = base.join(changes.select(key).distinct(), key, "left_anti").select(
        base.columns
    )
    return unchanged_df.unionByName(
        latest_changes.filter(~col(deleted)).drop(deleted), allowMissingColumns=True
    )
