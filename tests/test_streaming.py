"""Streaming results match batch results regardless of micro-batch boundaries or crash points."""

import re
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from podiumfit.errors import ConfigurationError
from podiumfit.plans import streams, streams_sql
from podiumfit.plans.ingestion_sql import MERGED_RESULTS_SQL
from podiumfit.racing.pace import CAR_KEY_COLUMNS
from podiumfit.racing.results import FINISH_POSITION_DESIGN, clean_results
from podiumfit.regression.model import ELASTIC_NET, LEAST_SQUARES
from podiumfit.regression.moments import Design
from podiumfit.sources import files
from podiumfit.sources.csv import write_lossless_csv
from podiumfit.sources.datasets import Dataset, publish
from podiumfit.sources.deliveries import QUARANTINE_TABLE
from podiumfit.sources.inline import inline_table
from podiumfit.sources.tables import read_table
from podiumfit.sources.workspace import get_shared_dir
from podiumfit.streaming import distinct, refit, sinks
from podiumfit.streaming.distinct import first_arrivals
from podiumfit.streaming.sources import read_table_stream
from tests.support import brute_force
from tests.support.compare import assert_rows, get_query_plan
from tests.support.stops import crash_after_commit, crash_before_commit
from tests.support.tables import read_rows, run_sql, write_csv_files, write_tables


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch, configure):
    configure({"spark.sql.shuffle.partitions": "3"})
    for module in (sinks, refit):
        monkeypatch.setattr(module, "MAX_LIVE_COMMITS", 2)


def run_with_crashes(job, write_batch):
    """Run the job over four batches, crashing before the second is committed and just after the third is."""
    write_batch(0)
    job()
    write_batch(1)
    with crash_before_commit(), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        job()
    job()
    write_batch(2)
    with crash_after_commit(), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        job()
    write_batch(3)
    return job()


def make_batch_writer(source_dir, target_dir, table, static):
    write_tables(target_dir, **{name: read_rows(source_dir, name) for name in static})
    rows = read_rows(source_dir, table)
    return lambda batch_index: write_tables(target_dir, **{table: rows[batch_index::4]})


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (streams.stream_latest_metrics, "run_metrics", streams_sql.LATEST_METRICS_SQL),
        (streams.stream_lap_pace, "lap_times", streams_sql.CAR_PACE_SQL),
        (
            streams.stream_error_monitor,
            "result_updates",
            streams_sql.MONTHLY_ERRORS_SQL,
        ),
    ],
    ids=["latest metrics", "lap pace", "monthly errors"],
)
def test_output_tables_recover_from_crashes(
    spark, awkward_dir, tmp_path, job, table, sql
):
    original_conf = spark.conf.getAll
    write_batch = make_batch_writer(
        awkward_dir, tmp_path, table, static=["drivers", "run_models"]
    )
    result_df = run_with_crashes(
        partial(job, spark, str(tmp_path), output=str(tmp_path / "out")), write_batch
    )
    assert_rows(result_df, run_sql(awkward_dir, sql))
    assert_rows(Dataset(spark, str(tmp_path / "out")).read(), result_df.collect())
    assert spark.conf.getAll == original_conf and not spark.streams.active


def test_many_batches_compact_state_and_clean_up_scratch_tables(
    spark, awkward_dir, tmp_path
):
    laps = read_rows(awkward_dir, "lap_times")
    scratch_dir = f"{get_shared_dir(spark)}/podiumfit"
    write_tables(tmp_path, drivers=read_rows(awkward_dir, "drivers"))
    for batch_index in range(9):
        write_tables(tmp_path, lap_times=laps[batch_index::9] + laps[:20])
    scratch_before = files.list_names(spark, scratch_dir)
    result_df = streams.stream_lap_pace(
        spark, str(tmp_path), files_per_batch=1, output=str(tmp_path / "out")
    )
    assert_rows(result_df, run_sql(awkward_dir, streams_sql.CAR_PACE_SQL))
    assert len(list((tmp_path / "out" / "seen" / "data").iterdir())) == 2
    assert files.list_names(spark, scratch_dir) == scratch_before


def read_dedup_state_files(output):
    return [
        pq.ParquetFile(path).read()
        for path in (output / "seen" / "data").rglob("*.parquet")
    ]


def test_dedup_state_is_clustered_by_car(spark, configure, awkward_dir, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    streams.stream_lap_pace(spark, awkward_dir, output=str(tmp_path))
    keys_by_file = [
        [(lap["race_id"], lap["driver_id"]) for lap in file.to_pylist()]
        for file in read_dedup_state_files(tmp_path)
    ]
    assert len(keys_by_file) > 1 and all(keys == sorted(keys) for keys in keys_by_file)
    assert sum(len(set(keys)) for keys in keys_by_file) == len(
        set().union(*keys_by_file)
    )


def test_laps_are_shuffled_once_with_adjacent_time_and_lap_columns(
    spark, monkeypatch, awkward_dir
):
    plans = []

    def spy_first_arrivals(*args, **kwargs):
        deduplicated_df = first_arrivals(*args, **kwargs)
        plans.append(re.sub(r"#\d+L?", "", get_query_plan(deduplicated_df)))
        return deduplicated_df

    monkeypatch.setattr(distinct, "first_arrivals", spy_first_arrivals)
    streams.stream_lap_pace(spark, awkward_dir)
    shuffle_inputs = re.findall(r"Exchange\nInput \[\d\]: \[(.*)\]", plans[0])
    assert shuffle_inputs == ["race_id, driver_id, lap_time, lap, lap_position"]


def test_pace_drops_duplicates_but_keeps_laps_differing_in_nulls_or_formatting(
    spark, tmp_path
):
    laps = [
        (1, 1, "1", "2", "1:30.000"),
        (1, 1, "2", "1", "1:30.000"),
        (1, 1, "01", "2", "1:30.000"),
        (1, 1, "1", "2", " 1:30.000"),
        (1, 1, None, "2", "1:20.000"),
        (1, 1, "2", None, "1:20.000"),
        (1, 1, "", None, "1:20.000"),
        (1, 1, None, None, "1:20.000"),
        (1, 1, "3", "2", None),
        (None, 1, None, None, "1:20.000"),
        (1, 2, "1", "2", "1:30.000"),
        (2, 1, "1", "2", "DNF"),
        (1, 9, "1", "2", "1:30.000"),
        (1, None, "1", "2", "1:30.000"),
    ]
    rows = [
        dict(zip([*CAR_KEY_COLUMNS, "lap", "lap_position", "lap_time"], lap))
        for lap in laps
    ]
    drivers = [{"driver_id": 1, "driver_ref": "one"}, {"driver_id": 2}]
    expected = [
        (1, 1, "one", 8, 80_000, 85_000.0),
        (1, 2, None, 1, 90_000, 90_000.0),
        (None, 1, "one", 1, 80_000, 80_000.0),
    ]
    assert_rows(
        streams.stream_lap_pace(
            spark, write_tables(tmp_path, drivers=drivers, lap_times=[])
        ),
        [],
    )
    for batch in (rows * 2, [], rows):
        write_tables(tmp_path, lap_times=batch)
        assert_rows(
            streams.stream_lap_pace(spark, str(tmp_path), output=str(tmp_path / "out")),
            expected,
        )


def test_hot_car_key_is_spread_across_partitions(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    hot_key_df = spark.range(180_000).selectExpr(
        "-1L AS race_id", "1L AS driver_id", "id % 90000 AS lap"
    )
    other_keys_df = spark.range(600).selectExpr(
        "id div 60 AS race_id", "id div 20 AS driver_id", "id % 10 AS lap"
    )
    deduplicated_df = first_arrivals(
        hot_key_df.union(other_keys_df),
        Dataset(spark, str(tmp_path)),
        "race_id",
        cluster_by=CAR_KEY_COLUMNS,
    )
    deduplicated_df.write.parquet(str(tmp_path / "seen" / "data"))
    race_ids_by_file = [
        file["race_id"].to_pylist() for file in read_dedup_state_files(tmp_path)
    ]
    assert sum(map(len, race_ids_by_file)) == 90_300
    assert all(
        len(race_ids) < 35_000 and race_ids == sorted(race_ids)
        for race_ids in race_ids_by_file
    )


def test_clustered_dedup_state_is_not_broadcast(spark, tmp_path):
    laps_df = spark.range(100).selectExpr(
        "id div 20 AS race_id", "id div 10 AS driver_id", "id % 10 AS lap"
    )
    publish(laps_df.filter("lap > 0"), str(tmp_path))
    deduplicated_df = first_arrivals(
        laps_df, Dataset(spark, str(tmp_path)), "race_id", cluster_by=CAR_KEY_COLUMNS
    )
    assert_rows(deduplicated_df, laps_df.filter("lap = 0").collect())
    assert "Broadcast" not in get_query_plan(deduplicated_df)


def test_error_monitor_rejects_restart_with_different_model(
    spark, awkward_dir, tmp_path
):
    def save_model(model_id):
        model = {
            "model_id": model_id,
            "saved_at": datetime(2024, 1, model_id),
            "intercept": 1.0,
            "weights": [],
        }
        write_tables(tmp_path, run_models=[model])

    path_kwargs = {"runs_dir": str(tmp_path), "output": str(tmp_path / "out")}
    run_monitor = partial(
        streams.stream_error_monitor, spark, awkward_dir, **path_kwargs
    )
    save_model(1)
    errors = run_monitor().collect()
    save_model(2)
    with pytest.raises(ConfigurationError, match="different model"):
        run_monitor()
    assert_rows(run_monitor(model_id=1), errors)


def test_stream_accepts_csv_tables_and_rejects_published_datasets(
    spark, awkward_dir, tmp_path
):
    # CSV cannot distinguish an empty lap time from a null one.
    rows = [
        row
        for row in read_rows(awkward_dir, "race_results")
        if row["fastest_lap_time"] != ""
    ]
    reference_dir = write_tables(
        tmp_path / "twin",
        race_results=rows,
        run_models=read_rows(awkward_dir, "run_models"),
    )
    race_results_df = read_table(spark, reference_dir, "race_results")
    write_lossless_csv(race_results_df, str(tmp_path / "csv" / "race_results"))
    scored_df = streams.stream_score_results(
        spark, str(tmp_path / "csv"), runs_dir=awkward_dir
    )
    assert_rows(
        scored_df, run_sql(reference_dir, streams_sql.LATEST_MODEL_PREDICTIONS_SQL)
    )
    publish(race_results_df, str(tmp_path / "race_results"))
    with pytest.raises(ConfigurationError, match="published dataset"):
        streams.stream_score_results(spark, str(tmp_path), runs_dir=awkward_dir)


def test_rejects_existing_output_without_checkpoint(spark, awkward_dir, tmp_path):
    publish(spark.range(1), str(tmp_path))
    with pytest.raises(ConfigurationError, match="no stream checkpoint"):
        streams.stream_latest_metrics(spark, awkward_dir, output=str(tmp_path))


def test_incoming_csv_files_are_cleaned_exactly_once(spark, awkward_dir, tmp_path):
    lines = read_rows(awkward_dir, "result_csv_lines")
    input_dir = str(tmp_path / "in")
    output = str(tmp_path / "out")
    file_names = sorted(
        {line["file_name"] for line in lines}, key=lambda name: name != "main.csv"
    )

    def write_batch(batch_index):
        write_csv_files(
            input_dir,
            [line for line in lines if line["file_name"] in file_names[batch_index::4]],
        )
        duplicates = [
            line | {"file_name": f"copy-{batch_index}.csv"}
            for line in lines
            if line["file_name"] == "marked name.csv"
        ]
        write_csv_files(input_dir, duplicates)

    result_df = run_with_crashes(
        partial(
            streams.stream_clean_results, spark, "", csv_path=input_dir, output=output
        ),
        write_batch,
    )
    assert_rows(result_df, run_sql(awkward_dir, streams_sql.CLEANED_DELIVERIES_SQL))
    assert Dataset(spark, output).read(QUARANTINE_TABLE).count() == 26


def test_each_result_is_scored_or_rejected_exactly_once(spark, awkward_dir, tmp_path):
    write_batch = make_batch_writer(
        awkward_dir, tmp_path, "race_results", static=["run_models"]
    )
    for batch_indices in ([0], [], [1, 2, 3]):
        for batch_index in batch_indices:
            write_batch(batch_index)
        scored_df = streams.stream_score_results(
            spark, str(tmp_path), files_per_batch=2, output=str(tmp_path / "out")
        )
    assert_rows(
        scored_df, run_sql(awkward_dir, streams_sql.LATEST_MODEL_PREDICTIONS_SQL)
    )
    processed_ids_df = spark.read.parquet(str(tmp_path / "out" / "scores")).select(
        "result_id"
    )
    assert_rows(
        processed_ids_df, run_sql(awkward_dir, "SELECT result_id FROM race_results")
    )


def test_refit_by_key_ranges_recovers_from_crashes(spark, awkward_dir, tmp_path):
    write_batch = make_batch_writer(awkward_dir, tmp_path, "result_updates", static=[])
    results = read_rows(awkward_dir, "race_results")
    write_tables(
        tmp_path, race_results=[row for row in results if row["result_id"] < 900]
    )
    incremental_fit = refit.IncrementalFit(
        base=read_table(spark, str(tmp_path), "race_results"),
        key="result_id",
        version=["issued_at", "update_id"],
        deleted="withdrawn",
        prepare=clean_results,
        design=FINISH_POSITION_DESIGN,
        settings=ELASTIC_NET,
        target=Dataset(spark, str(tmp_path / "out")),
        range_bits=3,
    )
    result_df = run_with_crashes(
        lambda: incremental_fit.follow(
            read_table_stream(spark, str(tmp_path), "result_updates")
        ),
        write_batch,
    )
    merged_results = brute_force.parse_valid_results(
        run_sql(tmp_path, MERGED_RESULTS_SQL), list(FINISH_POSITION_DESIGN.columns)
    )
    assert_rows(
        result_df,
        brute_force.fit(merged_results, 1.0, True, 0.5).table(),
        tolerance=1e-6,
    )


def test_refit_initializes_from_base_table_and_rejects_changed_base(
    spark, awkward_dir, tmp_path
):
    results = read_rows(awkward_dir, "race_results")
    input_dir = write_tables(tmp_path, race_results=results[1:], result_updates=[])
    refit_model = partial(
        streams.stream_refit_model, spark, input_dir, output=str(tmp_path / "out")
    )
    expected = brute_force.fit(
        brute_force.parse_valid_results(
            results[1:], list(FINISH_POSITION_DESIGN.columns)
        ),
        1.0,
        True,
        0.5,
    )
    assert_rows(refit_model(), expected.table(), tolerance=1e-6)
    write_tables(tmp_path, race_results=results[:1])
    with pytest.raises(ConfigurationError, match="different base table"):
        refit_model()


def test_refit_excludes_deleted_outlier_and_includes_extreme_keys(spark, tmp_path):
    base_df = inline_table(
        spark, [(1, 1, 3), (2, 2_000_000_000, 0)], "id bigint, x int, y int"
    )
    changes = [
        (2, None, None, 1, True),
        (-(2**63), 2, 5, 1, False),
        (2**63 - 1, 4, 9, 1, False),
    ]
    changes_df = inline_table(
        spark, changes, "id bigint, x int, y int, version int, deleted boolean"
    )
    changes_df.write.parquet(str(tmp_path / "feed"))
    design = Design("y", ("x",))
    target = Dataset(spark, str(tmp_path / "out"))
    incremental_fit = refit.IncrementalFit(
        base_df,
        "id",
        ["version"],
        "deleted",
        lambda df: df,
        design,
        LEAST_SQUARES,
        target,
    )
    result_df = incremental_fit.follow(
        spark.readStream.schema(changes_df.schema).parquet(str(tmp_path / "feed"))
    )
    assert_rows(result_df, [(0, "Intercept", 1.0), (1, "x", 2.0)], tolerance=1e-13)
