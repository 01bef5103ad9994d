"""Tests for the command-line interface."""

import pytest

from podiumfit import cli
from podiumfit.sources.datasets import Dataset
from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.tables import read_rows, write_csv_files


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda master: spark)


def test_list_prints_every_job_with_description(capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(cli.discover_jobs())


def test_run_passes_options_to_job(spark, sample_dir, tmp_path):
    options = [
        'design={"label": "laps", "features": ["status_id", "position_order"]}',
        'settings={"reg_param": 3, "elastic_net_param": 0.2}',
        'split={"key": "race_id", "weights": [1, 1]}',
    ]
    assert (
        cli.main(
            [
                "run",
                "lasso_coefficient_report",
                sample_dir,
                *options,
                "--export",
                str(tmp_path),
            ]
        )
        == 0
    )
    features = ["status_id", "position_order"]
    results_df = brute_force.parse_valid_results(
        read_rows(sample_dir, "race_results"), ["race_id", "laps", *features]
    )
    train_df = results_df[brute_force.uniform_hashes(results_df.race_id, "split") < 0.5]
    expected = brute_force.fit(train_df, 3, True, 0.2, features=features, label="laps")
    assert_rows(Dataset(spark, str(tmp_path)).read("parquet"), expected.table())


def test_experiment_runs_end_to_end_from_csv_files(sample_dir, tmp_path, capsys):
    input_dir = write_csv_files(
        tmp_path / "in", read_rows(sample_dir, "result_csv_lines")
    )
    assert cli.main(["experiment", input_dir, str(tmp_path / "out")]) == 0
    assert "is_best" in capsys.readouterr().out
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "raw",
        "cleaned",
        "reports",
        "runs",
    }


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (["colour=red"], "no option 'colour'"),
        (["n_rows=few"], "Cannot read n_rows"),
        ([], "no table 'race_results'"),
    ],
)
def test_invalid_input_exits_with_error_message(tmp_path, capsys, options, message):
    assert cli.main(["run", "preview_rows", str(tmp_path), *options]) == 1
    assert message in capsys.readouterr().err
