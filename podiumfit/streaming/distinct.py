"""Streaming deduplication with no limit on how late a duplicate can arrive.

A watermark would miss late duplicates, and ``dropDuplicates`` without one keeps the full history in
executor state and shuffles all duplicates of a row to one task. This module keeps the state in a Parquet
table instead. Each batch is deduplicated and then anti-joined against the key ranges it touches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import rank, row_number

from podiumfit.functions.names import column, unique_column_name
from podiumfit.operators.joins import null_safe_join
from podiumfit.operators.key_ranges import key_range_filter
from podiumfit.operators.skew import route_by_group_size
from podiumfit.sources.datasets import MAIN_TABLE, Dataset
from podiumfit.sources.inline import inline_table
from podiumfit.sources.workspace import materialize
from podiumfit.streaming.sinks import compact_commits, run_foreach_batch, upsert


def _deduplicate_by_group(batch: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return the distinct rows, sorted by ``group_columns`` within each partition.

    Each group is sorted in a single task, which drops duplicates without a hash table. Skewed groups
    are instead partially aggregated map-side and distributed across all tasks.
    """
    window = Window.partitionBy(*group_columns).orderBy(
        *(column(name) for name in batch.columns if name not in group_columns)
    )
    is_first = row_number().over(window) == rank().over(window)
    flag_column = unique_column_name("is_first", batch)

    def deduplicate_regular(df: DataFrame) -> DataFrame:
        # Repartition explicitly: the window's own shuffle would not preserve the caller's column order.
        return (
            df.repartition(*group_columns)
            .withColumn(flag_column, is_first)
            .filter(flag_column)
            .drop(flag_column)
        )

    def deduplicate_skewed(df: DataFrame) -> DataFrame:
        return df.distinct().sortWithinPartitions(*group_columns)

    return route_by_group_size(
        batch, group_columns, deduplicate_regular, deduplicate_skewed
    )


def first_arrivals(
    batch: DataFrame, seen: Dataset, key: str, *, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Return the batch's distinct rows that are not in ``seen``. The integer ``key`` should roughly increase over time.

    Rows are sorted by key within each file to enable data skipping in later batches. If the data has many small
    groups, pass the grouping columns as ``cluster_by``, starting with ``key``. Co-located rows compress better,
    and a single task can later aggregate the entire group.
    """
    deduplicated = (
        _deduplicate_by_group(batch, cluster_by) if cluster_by else batch.distinct()
    )
    if not seen.commits():
        return deduplicated if cluster_by else deduplicated.sortWithinPartitions(key)
    deduplicated = materialize(deduplicated)
    existing = seen.read(schema=deduplicated.schema).filter(
        key_range_filter(deduplicated, key)
    )
    if cluster_by:
        # Force a sort-merge join: clustered files are so small on disk that Spark would broadcast millions of rows.
        existing = existing.hint("merge")
    return null_safe_join(
        deduplicated, existing, deduplicated.columns, "left_anti"
    ).sortWithinPartitions(key)


def aggregate_distinct(
    stream: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    group_columns: Sequence[str],
    merge_exprs: Sequence[Column],
    target: Dataset,
    *,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Incrementally aggregate the stream's distinct rows into ``target`` and return that table.

    ``aggregate`` returns one row per value of ``group_columns``, and ``merge_exprs`` merges the other columns of
    two such rows. Each batch commits its unseen rows to ``<target>/seen`` and then upserts the affected
    groups. Steps that are already committed are skipped, so it is safe to restart between them.
    For ``cluster_by``, see :func:`first_arrivals`.
    """
    spark = target.spark
    seen = Dataset(spark, f"{target.root}/seen")
    schema = aggregate(inline_table(spark, [], stream.schema)).schema

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > seen.latest_number():
            compact_commits(seen, {MAIN_TABLE: key})
            with seen.commit(number=batch_id) as commit:
                commit.write(
                    {
                        MAIN_TABLE: first_arrivals(
                            batch, seen, key, cluster_by=cluster_by
                        )
                    }
                )
        if batch_id > target.latest_number():
            new_rows = seen.read_latest(schema=batch.schema)
            updates = aggregate(new_rows)
            if target.commits():
                stored = target.read(schema=schema)
                pruned = (
                    stored.filter(key_range_filter(new_rows, key))
                    if key in group_columns
                    else stored
                )
                matched = pruned.join(updates, list(group_columns), "left_semi")
                updates = (
                    updates.unionByName(matched)
                    .groupBy(*group_columns)
                    .agg(*merge_exprs)
                )
            upsert(updates, group_columns, target, batch_id)

    run_foreach_batch(stream.writeStream, process_batch, target)
    return target.read(schema=schema)
