"""Tests for the run store and the records that tracked jobs write to it."""

from datetime import datetime, timedelta, timezone

import pytest

from podiumfit.errors import MissingInputError
from podiumfit.plans import experiments, history, history_sql
from podiumfit.racing.grids import ALPHA_SWEEP
from podiumfit.regression.model import LinearModel
from podiumfit.sources.datasets import Dataset
from podiumfit.tracking.runs import Launch, utc_now
from podiumfit.tracking.store import MODELS, PARAMS, RUNS, RunStore
from tests.support.compare import assert_rows
from tests.support.stops import SimulatedCrash, crash_before_commit
from tests.support.tables import run_sql, write_tables

RUN_TIMESTAMP = datetime(2023, 5, 1, 12)


@pytest.fixture
def store(spark, tmp_path):
    return RunStore(spark, str(tmp_path / "runs"))


def get_table_row_counts(store):
    return [store.table(name).count() for name in (RUNS, MODELS)]


def test_model_round_trips_exactly(spark, store):
    model = LinearModel(("z", "a", "m"), (0.1 + 0.2, 0.0, -5e-324), 1 / 3)
    launch = Launch(experiment_id=4)
    runs = [launch.run("fitted", model=model), launch.run("bare")]
    store.record(launch, runs)
    assert RunStore(spark, store.root).load_model(runs[0].run_id) == model
    with pytest.raises(MissingInputError, match="no model"):
        store.load_model(runs[1].run_id)
    assert store.load_model(runs[0].run_id, experiment_id=4) == model
    with pytest.raises(MissingInputError, match="no model"):
        store.load_model(runs[0].run_id, experiment_id=5)
    with pytest.raises(MissingInputError, match="no artifact"):
        store.read_artifact(runs[0].run_id, "plot")
    assert all("/experiment_id=4/" in path for path in store.table(RUNS).inputFiles())


def test_run_ids_are_deterministic_and_unique_per_launch_and_run():
    def make_run_id(launch_id="monday", name="fit", **run_kwargs):
        return Launch(launch_id=launch_id).run(name, **run_kwargs).run_id

    assert make_run_id(params={"a": 1, "b": 2}) == make_run_id(
        params={"b": 2, "a": 1}, metrics={"rmse": 1.0}
    )
    variants = [
        {},
        {"launch_id": None},
        {"name": "other"},
        {"params": {"a": 1}},
        {"parent_run_id": "search"},
    ]
    assert len({make_run_id(**kwargs) for kwargs in variants}) == len(variants)


def test_restarted_sweep_adds_only_missing_runs_and_new_sweep_appends(
    spark, sample_dir, store
):
    def run_sweep(**kwargs):
        return {
            row.run_id
            for row in experiments.tracked_alpha_sweep(
                spark, sample_dir, **kwargs
            ).collect()
        }

    initial_run_ids = run_sweep(
        candidates=ALPHA_SWEEP[:4], launch_id="monday", output=store.root
    )
    with crash_before_commit(), pytest.raises(SimulatedCrash):
        run_sweep(launch_id="monday", output=store.root)
    assert get_table_row_counts(store) == [4, 4]
    completed_run_ids = run_sweep(launch_id="monday", output=store.root)
    assert initial_run_ids < completed_run_ids and get_table_row_counts(store) == [
        11,
        11,
    ]
    assert not completed_run_ids & run_sweep(
        output=store.root
    ) and get_table_row_counts(store) == [22, 22]


def test_history_jobs_read_recorded_grid_search_runs(spark, sample_dir, store):
    with crash_before_commit(), pytest.raises(SimulatedCrash):
        experiments.tracked_grid_search(spark, sample_dir, output=store.root)
    assert get_table_row_counts(store) == [0, 0]
    search = experiments.tracked_grid_search(
        spark, sample_dir, output=store.root
    ).first()
    assert get_table_row_counts(store) == [89, 89]

    best_trial_df = history.best_trial_per_search(spark, store.root).drop(
        "best_run_id", "second_rmse"
    )
    assert_rows(
        best_trial_df,
        [(search.run_id, 88, 88, search.validation_rmse, search.test_rmse)],
    )
    assert_rows(
        history.top_runs(spark, store.root).select("run_id", "rmse"),
        [(search.run_id, search.test_rmse)],
    )
    assert_rows(history.tracking_store_audit(spark, store.root), [])
    assert (
        history.rescore_stored_models(spark, sample_dir, runs_dir=store.root).count()
        == 89
    )
    assert (
        history.score_with_best_run(spark, sample_dir, runs_dir=store.root).count() > 0
    )


def test_run_records_params_metrics_model_and_artifacts(spark, sample_dir, store):
    experiments.run_artifacts(spark, sample_dir, output=store.root)
    (run,) = history.compare_runs(spark, store.root).collect()
    assert (run.reg_param, run.fit_intercept, run.elastic_net_param) == (
        "1.0",
        "true",
        "0.0",
    )
    assert run.mae < run.rmse == pytest.approx(run.mse**0.5) and 0 < run.r2 < 1
    expected_df = store.load_model(run.run_id).coefficient_table(spark)
    assert_rows(
        store.read_artifact(run.run_id, "coefficients", expected_df.schema),
        expected_df.collect(),
        tolerance=0,
    )


def test_restarted_experiment_completes_without_duplicate_runs(
    spark, sample_dir, tmp_path, store
):
    def run_experiment():
        return experiments.full_experiment_from_csv(
            spark, sample_dir, output=str(tmp_path)
        ).collect()

    with crash_before_commit("/runs/"), pytest.raises(SimulatedCrash):
        run_experiment()
    assert get_table_row_counts(store) == [0, 0]
    assert run_experiment() == run_experiment()
    assert get_table_row_counts(store) == [100, 100]
    reports = Dataset(spark, str(tmp_path / "reports"))
    assert [
        reports.read(name).count() for name in ("statistics", "schema", "coefficients")
    ] == [5, 9, 7]


def test_history_import_is_idempotent_and_includes_late_arriving_runs(
    spark, tmp_path, store
):
    def import_runs(dir_name, runs):
        params = [
            {"run_id": run_id, "param_key": "regParam", "param_value": "1"}
            for run_id in "aab"
        ]
        metrics = [
            {
                "run_id": "a",
                "metric_key": "rmse",
                "metric_value": float("nan"),
                "logged_at": RUN_TIMESTAMP,
            }
        ] * 2
        input_dir = write_tables(
            tmp_path / dir_name,
            tracked_runs=runs,
            run_params=params,
            run_metrics=metrics,
        )
        return history.publish_run_store(spark, input_dir, output=store.root)

    active_run = {
        "run_id": "a",
        "experiment_id": 1,
        "run_status": "RUNNING",
        "started_at": RUN_TIMESTAMP,
    }
    with crash_before_commit(), pytest.raises(SimulatedCrash):
        import_runs("stopped", [active_run])
    for attempt in ("first", "again"):
        assert_rows(import_runs(attempt, [active_run]), [(1, 1, 0, 1, 1)])
        assert_rows(store.set_aside(PARAMS), [("b", "regParam", "1")])

    updated_runs = [
        active_run | {"run_status": "FINISHED"},
        active_run | {"run_id": "b", "experiment_id": 2, "parent_run_id": "a"},
    ]
    assert_rows(import_runs("later", updated_runs), [(1, 1, 0, 1, 1), (2, 1, 1, 1, 0)])
    assert_rows(
        store.table(RUNS).select("run_id", "run_status"),
        [("a", "FINISHED"), ("b", "RUNNING")],
    )
    assert_rows(store.set_aside(PARAMS), [])


def test_imported_store_predictions_match_source_tables(spark, awkward_dir, store):
    for _ in range(2):
        history.publish_run_store(spark, awkward_dir, output=store.root)
    scored_df = history.score_with_best_run(spark, awkward_dir, runs_dir=store.root)
    assert_rows(scored_df, run_sql(awkward_dir, history_sql.BEST_RUN_PREDICTIONS_SQL))
    assert store.table(MODELS).groupBy("model_id").count().filter("count > 1").isEmpty()


def test_predictions_are_stored_per_run(spark, sample_dir, store):
    predictions_df = experiments.tuned_model_predictions(
        spark, sample_dir, candidates=ALPHA_SWEEP[:2], output=store.root
    )
    expected = {"tuned-model": predictions_df.count()}
    expected["batch-scoring"] = experiments.model_roundtrip(
        spark, sample_dir, output=store.root
    ).count()
    for run in store.table(RUNS).filter("parent_run_id IS NULL").collect():
        assert Dataset(
            spark, f"{store.root}/predictions/{run.run_id}"
        ).read().count() == expected.pop(run.run_name)
    assert not expected


def test_active_run_duration_uses_current_time_by_default(spark, tmp_path):
    started_at = utc_now() - timedelta(hours=1)
    input_dir = write_tables(
        tmp_path, tracked_runs=[{"run_id": "a", "started_at": started_at}]
    )
    assert history.run_durations(
        spark, input_dir
    ).first().elapsed_seconds == pytest.approx(3600, abs=120)
    as_of_utc_minus_2 = started_at.replace(tzinfo=timezone(timedelta(hours=-2)))
    assert_rows(
        history.run_durations(spark, input_dir, as_of=as_of_utc_minus_2),
        [("a", True, 7200)],
    )
