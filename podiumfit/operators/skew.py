"""Skew handling: exact joins and per-group operations for groups too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from podiumfit.functions.names import unique_column_name
from podiumfit.operators.joins import MAX_BROADCAST_ROWS, null_safe_join
from podiumfit.sources.workspace import materialize

HOT_GROUP_ROWS = 100_000
ROWS_PER_TASK = 500_000

_PROBES_PER_HOT_GROUP = 400

# Many small salt buckets hash more evenly across tasks than a few large ones.
_SALTS_PER_HOT_SHARE = 16

Transform = Callable[[DataFrame], DataFrame]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partition_by_keys(df: DataFrame, keys: Sequence[str], *, size: int) -> DataFrame:
    """Repartition by ``keys`` so that ``size`` rows average at most ``ROWS_PER_TASK`` per partition.

    Adaptive query execution (AQE) never adds partitions, and coalesces them by compressed size, which for
    repetitive rows is far below the memory a hash table or sort needs. It respects an explicit partition count.
    """
    if size <= ROWS_PER_TASK:
        return df.repartition(*keys)
    return df.repartition(
        max(math.ceil(size / ROWS_PER_TASK), get_shuffle_partitions(df)), *keys
    )


def _find_hot_groups(
    df: DataFrame, keys: Sequence[str], hot_rows: int
) -> tuple[int, DataFrame]:
    """Return the number of groups larger than ``hot_rows`` and a materialized table of their keys and ``_rows``.

    Sizes are estimated from a sample to avoid shuffling every key. The estimates only select the execution
    strategy for a group; every row is processed either way, with the same result.
    """
    sample_fraction = min(1.0, _PROBES_PER_HOT_GROUP / hot_rows)
    sampled_keys = df.select(*keys).sample(sample_fraction, seed=0)
    group_sizes = sampled_keys.groupBy(*keys).agg(
        (count("*") / sample_fraction).alias("_rows")
    )
    hot_groups = materialize(group_sizes.filter(col("_rows") > hot_rows))
    return hot_groups.count(), hot_groups


def join_salted_lookups(
    facts: DataFrame,
    keys: Sequence[str],
    lookups: Sequence[DataFrame],
    *,
    row_id: str,
    hot_rows: int = HOT_GROUP_ROWS,
    sizes_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join lookups that have one row per key, salting the hot keys of ``facts`` by ``row_id``.

    AQE splits a hot key only in a plain two-table join. Use this function where it cannot: when a lookup
    is an aggregate on the same keys, or when several joins share one shuffle.
    If given, ``sizes_from`` is a cheaper superset of ``facts`` used to detect hot keys.
    """
    n_hot_groups, hot_groups = _find_hot_groups(
        facts if sizes_from is None else sizes_from, keys, hot_rows
    )
    join_keys = list(keys)
    if n_hot_groups:
        n_salts = coalesce(ceil(col("_rows") * _SALTS_PER_HOT_SHARE / hot_rows), lit(1))
        facts_with_sizes = broadcast_or_salted_join(
            facts, hot_groups, join_keys, row_id, size=n_hot_groups
        )
        facts = facts_with_sizes.select(
            *facts.columns, pmod(xxhash64(row_id), n_salts).alias("_salt")
        )
        exploded_salt = explode(sequence(lit(0), n_salts - 1)).alias("_salt")
        lookups = [
            lookup.join(hot_groups, join_keys, "left").select(
                *lookup.columns, exploded_salt
            )
            for lookup in lookups
        ]
        join_keys.append("_salt")
    return reduce(
        lambda joined, lookup: joined.join(lookup, join_keys, "left"), lookups, facts
    ).drop("_salt")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Perform an inner join or any left join variant, salting every key by ``salt_by`` to spread it across tasks.

    Lookup rows are replicated only for the salts their key uses, so rare keys need no extra copies and no
    pass is needed to detect hot keys. ``df`` is read twice, so it should be cheap to compute.
    """
    salt_col = unique_column_name("salt", df, lookup)
    salted_df = df.withColumn(
        salt_col, pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df)))
    )
    salted_lookup = (
        salted_df.select(*keys, salt_col).distinct().join(lookup, list(keys))
    )
    return salted_df.join(salted_lookup, [*keys, salt_col], how).drop(salt_col)


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
    *,
    size: int,
) -> DataFrame:
    """Broadcast-join a narrow lookup if its row count ``size`` is small enough, otherwise use :func:`salted_join`."""
    if size <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, salt_by, how)


def route_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    small: Transform,
    large: Transform,
    *,
    hot_rows: int = HOT_GROUP_ROWS,
    sizes_from: DataFrame | None = None,
) -> DataFrame:
    """Apply ``small`` to groups of at most ``hot_rows`` rows and ``large`` to the rest.

    ``large`` must handle groups of any size: it receives every row when there are too many hot groups to
    broadcast. If ``df`` is expensive, pass a cheaper superset as ``sizes_from`` so ``df`` is computed only once.
    """
    n_hot_groups, hot_groups = _find_hot_groups(
        df if sizes_from is None else sizes_from, keys, hot_rows
    )
    if n_hot_groups == 0:
        return small(df)
    if sizes_from is not None:
        df = materialize(df)
    if n_hot_groups > MAX_BROADCAST_ROWS:
        return large(df)
    hot_groups = broadcast(hot_groups)
    small_result = small(null_safe_join(df, hot_groups, keys, "left_anti"))
    return small_result.unionByName(
        large(null_safe_join(df, hot_groups, keys, "left_semi"))
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, Column],
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Add per-group running totals of ``amounts``, distributing each group across multiple tasks.

    Rows are range-partitioned by ``(keys, order)`` and summed within each partition, then offset by their
    group's total from preceding partitions. Range boundaries are sampled, so the partitioned data is
    materialized to keep them the same for both steps. ``order`` should have no ties within a group.
    """
    n_ranges = get_shuffle_partitions(df)
    partitioned = materialize(
        df.repartitionByRange(n_ranges, *keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_struct = struct(
        *(F.sum(name).over(offset_window).alias(name) for name in amounts)
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *keys,
            "_range",
            when(count("*").over(offset_window) > 0, offset_struct).alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    frame_end = Window.currentRow if inclusive else -1
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    # Only a partition's first group can continue from an earlier one, so this broadcasts at most one row per partition.
    with_offsets = null_safe_join(
        partitioned, broadcast(offsets), [*keys, "_range"], "left"
    )
    totals = {
        name: zeroifnull(F.sum(amount).over(running_window))
        + zeroifnull(col("_carried")[name])
        for name, amount in amounts.items()
    }
    return (
        with_offsets.repartitionById(n_ranges, "_range")
        .withColumns(totals)
        .drop("_range", "_carried")
    )


def running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], amount: Column, name: str
) -> DataFrame:
    """Add the running total of a single ``amount`` as column ``name``. See :func:`running_totals`."""
    return running_totals(df, keys, order, {name: amount})
