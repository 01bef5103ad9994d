"""Write and list Parquet tables partitioned by a high-cardinality key."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from podiumfit.sources import files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4


def write_partitioned(df: DataFrame, path: str, key: str) -> None:
    """Write the equivalent of ``df.write.partitionBy(key).parquet(path)``, for an integer key and a staging ``path``.

    On a mounted file system, Hadoop without its native library forks a process for every file and directory, which
    dominates the cost of writing small partitions. In that case each task writes its files with Arrow instead. A
    retried task overwrites the files of its previous attempt, so ``df`` must be deterministically partitioned by value.
    """
    local_dir = files.mounted_path(df.sparkSession, path)
    if local_dir is None:
        df.write.partitionBy(key).parquet(path)
        return

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, pa.RecordBatch]]:
        for batch in batches:
            key_runs = pc.run_end_encode(batch[key])
            data = batch.drop_columns(key)
            run_ends = key_runs.run_ends.to_pylist()
            for value, start, end in zip(
                key_runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield value, data.slice(start, end - start)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        for value, group in groupby(split_by_key(batches), itemgetter(0)):
            partition_dir = (
                f"{local_dir}/{key}={_NULL_PARTITION if value is None else value}"
            )
            os.makedirs(partition_dir, exist_ok=True)
            # Readers ignore dot-prefixed files, so a failed task never exposes a partially written file.
            temp_path, (_, first_batch) = (
                f"{partition_dir}/.attempt-{task.taskAttemptId()}",
                next(group),
            )
            with pa.OSFile(temp_path, "wb") as sink, pq.ParquetWriter(
                sink, first_batch.schema, write_page_checksum=True
            ) as writer:
                writer.write_batch(first_batch)
                for _, batch in group:
                    writer.write_batch(batch)
            os.replace(
                temp_path,
                f"{partition_dir}/part-{task.partitionId():05d}.snappy.parquet",
            )
        yield from ()

    df.sortWithinPartitions(key).mapInArrow(write_files, df.schema).write.format(
        "noop"
    ).mode("append").save()
    files.create_marker(df.sparkSession, f"{path}/_SUCCESS")


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition discovery at a few tasks per core (not one per directory), unless already set."""
    if spark.conf.get(_LISTING_TASKS, None) is not None:
        yield
        return
    spark.conf.set(
        _LISTING_TASKS, _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_TASKS)
