"""Joins between large tables and lookup tables that have one row per key.

Lookup tables grow with the data, so they are broadcast only up to a size threshold. Above it, adaptive
query execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from podiumfit.functions.names import column

MAX_BROADCAST_ROWS = 50_000


def join_dimension(dimension: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Inner join facts to a dimension, returning the join key, then the dimension columns, then the fact columns.

    Each task builds a hash table from only its part of the dimension and streams the facts. A sort-merge join would
    sort the facts, and so buffer all rows for a hot key in one task.
    """
    strategy = (
        "broadcast" if dimension.count() <= MAX_BROADCAST_ROWS else "shuffle_hash"
    )
    return dimension.hint(strategy).join(facts, key)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named ``keys`` using null-safe equality. Supports inner and all left join types."""
    aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    conditions = [column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def find_orphan_keys(
    facts: DataFrame, dimension: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the keys in ``facts`` that are missing from ``dimension``, with ``n_rows`` per key and ``by`` group."""
    key_counts = facts.groupBy(key, *by).agg(count("*").alias("n_rows"))
    return key_counts.join(dimension.select(key), key, "left_anti")
