"""Streaming query execution and exactly-once batch writes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from podiumfit.errors import ConfigurationError
from podiumfit.operators.merging import get_latest_rows
from podiumfit.sources import files
from podiumfit.sources.datasets import MAIN_TABLE, Dataset
from podiumfit.sources.workspace import scratch_scope

# Readers merge at most this many commits; the next batch compacts them into one.
MAX_LIVE_COMMITS = 16

# State grows with the number of keys, so store it off-heap in RocksDB unless the session overrides this.
_DEFAULT_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_available_now(
    writer: DataStreamWriter, target: Dataset, first_commit: int = 0
) -> None:
    """Process all available data, checkpointing next to the output and leaving the session config unchanged.

    Batch commits are numbered from ``first_commit``. A target with such commits but no checkpoint is rejected,
    because the stream would restart its numbering and treat new batches as replays.
    """
    conf = target.spark.conf
    checkpoint = f"{target.root}/_checkpoint"
    if target.latest_number() >= first_commit and not files.exists(
        target.spark, checkpoint
    ):
        raise ConfigurationError(
            f"{target.root} holds data but no stream checkpoint; choose a new output."
        )
    defaults = {
        key: value
        for key, value in _DEFAULT_STATE_STORE_CONF.items()
        if conf.get(key, None) is None
    }
    try:
        for key, value in defaults.items():
            conf.set(key, value)
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for key in defaults:
            conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    writer: DataStreamWriter,
    process_batch: Callable[[DataFrame, int], None],
    target: Dataset,
    first_commit: int = 0,
) -> None:
    """Call :func:`run_available_now` with a ``foreachBatch`` handler, releasing scratch tables after each batch."""

    def process_batch_in_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(target.spark):
            process_batch(batch, batch_id)

    run_available_now(writer.foreachBatch(process_batch_in_scope), target, first_commit)


def upsert(
    updates: DataFrame, keys: Sequence[str], target: Dataset, number: int
) -> None:
    """Upsert rows into ``target`` by ``keys``. Only the updates are written, unless compaction is due."""
    target.declare_keys(keys)
    should_compact = len(target.commits()) >= MAX_LIVE_COMMITS
    if should_compact:
        stored = target.read(schema=updates.schema).withColumn("_is_new", lit(False))
        versions = stored.unionByName(updates.withColumn("_is_new", lit(True)))
        updates = get_latest_rows(versions, keys, ["_is_new"]).drop("_is_new")
    with target.commit(replace=should_compact, number=number) as commit:
        commit.write({MAIN_TABLE: updates.sortWithinPartitions(*keys)})


def compact_commits(target: Dataset, sort_keys: Mapping[str, str]) -> None:
    """Apply tiered compaction to an append-only dataset. ``sort_keys`` maps each table to its sort column.

    Every ``MAX_LIVE_COMMITS`` commits in one tier are merged into a single commit in the next. The directory
    count and write amplification therefore grow logarithmically with the number of batches.
    """
    n_batches, span = target.latest_number() + 1, 1
    while n_batches and n_batches % (span * MAX_LIVE_COMMITS) == 0:
        span *= MAX_LIVE_COMMITS
    commits_to_merge = [
        commit for commit in target.commits() if commit.number >= n_batches - span
    ]
    if len(commits_to_merge) > 1:
        reader = target.spark.read.option("recursiveFileLookup", True)
        tables = {}
        for table, key in sort_keys.items():
            df = reader.parquet(*target.paths(table)[-len(commits_to_merge) :])
            # The hash lets a skewed key span multiple range partitions.
            tables[table] = df.sort(key, xxhash64(*df.columns))
        with target.commit(
            replace=True, since=n_batches - span, number=n_batches - 1
        ) as commit:
            commit.write(tables)


def upsert_stream(
    aggregated: DataFrame, keys: Sequence[str], target: Dataset
) -> DataFrame:
    """Upsert a streaming aggregation into ``target`` and return the table. Batch replays are idempotent."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > target.latest_number():
            upsert(batch, keys, target, batch_id)
        else:
            # A replayed batch must still be evaluated for the state store to advance.
            batch.write.format("noop").mode("append").save()

    run_foreach_batch(
        aggregated.writeStream.outputMode("update"), process_batch, target
    )
    return target.read(schema=aggregated.schema)
