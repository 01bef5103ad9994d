"""Tests for tables partitioned by a high-cardinality key."""

import os

import pytest
from pyspark import TaskContext

from podiumfit.sources import files
from podiumfit.sources.partitions import write_partitioned
from podiumfit.tracking.store import RUNS, RunStore
from tests.support.compare import assert_rows, spark_jobs


@pytest.fixture
def rows(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    return spark.range(120, numPartitions=2).selectExpr(
        "id",
        "timestampadd(YEAR, id * 10, TIMESTAMP_NTZ '1023-03-12 02:30:00.000001') AS at",
        "if(id % 3 = 0, NULL, array(struct('é' AS feature, id / 7 AS coefficient))) AS weights",
        "nullif(id % 5 - 1, 3) AS key",
    )


@pytest.mark.parametrize("mounted", [True, False])
def test_partitioned_write_round_trips_with_spark_layout(
    spark, rows, tmp_path, monkeypatch, mounted
):
    if not mounted:
        monkeypatch.setattr(files, "mounted_path", lambda spark, path: None)
    for name, df in {"some rows": rows, "none": rows.limit(0)}.items():
        write_partitioned(df, f"file://{tmp_path}/{name}", "key")
        assert_rows(
            spark.read.schema(rows.schema).parquet(f"{tmp_path}/{name}"), df.collect()
        )
    partition_dirs = {
        directory.name for directory in (tmp_path / "some rows").glob("key=*")
    }
    assert partition_dirs == {
        f"key={key}" for key in (-1, 0, 1, 2, "__HIVE_DEFAULT_PARTITION__")
    }


def test_task_retry_does_not_lose_or_duplicate_rows(spark, rows, tmp_path, monkeypatch):
    map_in_arrow = type(rows).mapInArrow

    def map_with_task_failures(df, func, schema):
        def fail_first_attempt(batches):
            for index, batch in enumerate(batches):
                if index == 4 and TaskContext.get().attemptNumber() == 0:
                    raise ConnectionError("executor lost, by the test")
                yield batch

        return map_in_arrow(
            df, lambda batches: func(fail_first_attempt(batches)), schema
        )

    monkeypatch.setattr(type(rows), "mapInArrow", map_with_task_failures)
    write_partitioned(rows, str(tmp_path / "table"), "key")
    assert_rows(
        spark.read.schema(rows.schema).parquet(str(tmp_path / "table")), rows.collect()
    )


def test_run_store_writes_one_file_per_experiment_and_limits_listing_tasks(
    spark, tmp_path
):
    n_experiments = 40 * spark.sparkContext.defaultParallelism
    store = RunStore(spark, str(tmp_path))
    tracker = spark.sparkContext.statusTracker()
    store.import_history(
        spark.range(n_experiments).selectExpr(
            "string(id) AS run_id", "id AS experiment_id"
        ),
        {},
    )
    with spark_jobs(spark) as jobs:
        runs_df = store.table(RUNS)
    stages = [stage for job in jobs for stage in tracker.getJobInfo(job).stageIds]
    assert (
        sum(tracker.getStageInfo(stage).numTasks for stage in stages)
        <= n_experiments / 10
    )
    assert [
        len(os.listdir(directory))
        for directory in tmp_path.glob(f"{RUNS}/*/experiment_id=*")
    ] == [1] * n_experiments
    assert runs_df.filter("run_id = string(experiment_id)").count() == n_experiments
    assert (
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism", None)
        is None
    )
