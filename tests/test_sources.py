"""Tests for table reads, file ingestion and crash-safe dataset writes. All inputs are synthetic."""

import itertools
import shutil
from collections import Counter
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, substring_index, url_decode

from podiumfit.errors import ConfigurationError, MissingInputError
from podiumfit.plans.cleaning import cast_integers, wrangle_results
from podiumfit.plans.features import join_laps_to_drivers, race_feature_table
from podiumfit.plans.ingestion import export_results_csv, ingest_results_csv
from podiumfit.sources import files
from podiumfit.sources.csv import export_table, has_multi_line_records, read_csv
from podiumfit.sources.datasets import Dataset, publish
from podiumfit.sources.deliveries import QUARANTINE_TABLE, read_lines
from podiumfit.sources.inline import inline_table
from podiumfit.sources.tables import load, read_table
from podiumfit.sources.workspace import materialize, scratch_scope, get_shared_dir
from tests.support.awkward import HEADER
from tests.support.compare import assert_rows
from tests.support.stops import SimulatedCrash, crash_after_commit, crash_before_commit
from tests.support.tables import read_rows, write_csv_files

RESULT_LINE = '{},2,3,4,5,"1",1,0.5,57,\\N,"1:27.452","218.700",1,\\N'


def test_publish_overwrites_atomically(spark, tmp_path):
    path = str(tmp_path)

    def get_row_counts():
        return load(spark, path).count(), spark.read.parquet(f"{path}/data").count()

    publish(spark.range(3), path)
    with crash_before_commit(), pytest.raises(SimulatedCrash):
        publish(spark.range(100), path)
    assert get_row_counts() == (3, 3)
    with crash_after_commit(), pytest.raises(SimulatedCrash):
        publish(spark.range(4), path)
    assert get_row_counts() == (4, 3)
    publish(spark.range(5), path)
    assert (
        get_row_counts() == (5, 5)
        and spark.read.parquet(f"{path}/_superseded/data").count() == 3
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (export_results_csv, "parquet"),
        (wrangle_results, "data"),
        (race_feature_table, "data"),
    ],
)
def test_rerun_is_idempotent_for_direct_reads_and_preserves_unrelated_files(
    spark, awkward_dir, tmp_path, job, table
):
    job(spark, awkward_dir, output=str(tmp_path))
    unrelated_files = [tmp_path / "notes.txt", tmp_path / table / "_notes.txt"]
    for path in unrelated_files:
        path.write_text("mine")
    n_rows = job(spark, awkward_dir, output=str(tmp_path)).count()
    assert spark.read.parquet(str(tmp_path / table)).count() == n_rows and all(
        map(Path.exists, unrelated_files)
    )
    if job is export_results_csv:
        assert (
            spark.read.csv(
                str(tmp_path / "csv"), header=True, multiLine=True, escape='"'
            ).count()
            == n_rows
        )


def test_export_reads_back_as_source_table(spark, awkward_dir, tmp_path):
    export_results_csv(
        spark, awkward_dir, output=str(tmp_path / "whole" / "race_results")
    )
    csv_dir = tmp_path / "whole" / "race_results" / "csv"
    shutil.copytree(csv_dir, tmp_path / "folder" / "race_results")
    shutil.copytree(next(csv_dir.iterdir()), tmp_path / "files" / "race_results")
    expected = cast_integers(spark, awkward_dir).collect()
    for layout in ("whole", "folder", "files"):
        assert_rows(cast_integers(spark, str(tmp_path / layout)), expected)


def test_publish_rejects_output_path_of_another_job(spark, tmp_path):
    export_table(spark.range(3), str(tmp_path))
    assert export_table(spark.range(2), str(tmp_path)).count() == 2
    with pytest.raises(ConfigurationError, match="another job"):
        publish(spark.range(1), str(tmp_path))
    assert Dataset(spark, str(tmp_path)).read("parquet").count() == 2


def test_multi_table_commit_is_atomic(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    failing_df = spark.range(1).filter(
        assert_true(col("id") > 0, "lost an executor").isNull()
    )
    with pytest.raises(Exception, match="lost an executor"), dataset.commit() as commit:
        commit.write({"good": spark.range(2), "bad": failing_df})
    assert dataset.read("good", "id bigint").count() == 0
    with pytest.raises(MissingInputError, match="good"):
        dataset.read("good")


def test_later_commits_upsert_by_declared_key(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    for rows in ([(1, "old"), (2, "kept")], [(1, "new")]):
        with dataset.commit() as commit:
            commit.write({"data": inline_table(spark, rows, "id int, text string")})
    assert dataset.read().count() == 3
    dataset.declare_keys(["id"])
    assert_rows(load(spark, str(tmp_path)), [(1, "new"), (2, "kept")])


def test_materialize_writes_to_session_shared_dir(spark):
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(2)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_temp_tables(spark):
    existing_df = materialize(spark.range(2))
    with scratch_scope(spark):
        scratch_files = materialize(spark.range(3)).inputFiles()
        published_df = publish(spark.range(4))
    assert not any(files.exists(spark, path) for path in scratch_files) and (
        existing_df.count(),
        published_df.count(),
    ) == (2, 4)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_shared_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    alphabet = ['"', ",", "\\", "\n", "\r", " ", "N", "#", "\0", "\ufeff", "\U0001f3c1"]
    strings = [
        None,
        *(
            "".join(chars)
            for size in (1, 2, 3, 4)
            for chars in itertools.product(alphabet, repeat=size)
        ),
    ]
    rows = [
        *zip(strings, range(len(strings)), reversed(strings)),
        (None, None, None),
        ("first", None, "last"),
    ]
    assert_rows(
        export_table(
            inline_table(spark, rows, "first string, id int, last string"),
            str(tmp_path),
        ),
        rows,
    )
    assert_rows(Dataset(spark, str(tmp_path)).read("parquet"), rows)


def test_csv_export_preserves_nested_values_and_microseconds(spark):
    timestamp = datetime(2023, 3, 12, 2, 30, 0, 123456)
    rows = [
        ([0.1 + 0.2, None], ['a,"b'], timestamp, timestamp.date(), 5e-324),
        (None, [], None, None, float("-inf")),
    ]
    df = inline_table(
        spark,
        rows,
        "vector array<double>, names array<string>, at timestamp_ntz, day date, x double",
    )
    assert_rows(export_table(df), rows, tolerance=0)


def test_read_csv_returns_strings_and_preserves_null_marker(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,lap time\n1,\\N\n2,\n3," a ""b"" "\n')
    assert_rows(
        read_csv(spark, (tmp_path / "a.csv").as_uri()),
        [("1", "\\N"), ("2", None), ("3", ' a "b" ')],
    )


def test_cleaning_accepts_csv_path_and_reports_missing_columns(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(f"\ufeff{HEADER}\n{RESULT_LINE.format(2**40)}\n", encoding="utf-8")
    assert_rows(
        wrangle_results(spark, "", results_path=str(path)),
        [(2, 3, 2**40, 1, 0, 57, None, 218, 1)],
    )
    path.write_text(HEADER.replace("statusId", "state") + "\n")
    with pytest.raises(MissingInputError, match=r"lacks the columns \['status_id'\]"):
        wrangle_results(spark, "", results_path=str(path))
    with pytest.raises(MissingInputError, match="no table 'races'"):
        read_table(spark, str(tmp_path), "races")


def test_csv_join_key_column_name_is_case_insensitive(spark, tmp_path):
    header = "DriverId,driverRef,code,forename,surname,dob,nationality"
    (tmp_path / "drivers.csv").write_text(f"{header}\n7,r,C,F,S,2000-01-02,N\n")
    (tmp_path / "lap_times").mkdir()
    (tmp_path / "lap_times" / "1.csv").write_text(
        "raceId,DRIVERID,lap,lapPosition,lapTime\n1,7,1,2,x\n1,8,1,1,y\n"
    )
    assert_rows(
        join_laps_to_drivers(spark, str(tmp_path)),
        [(7, "r", "C", "F", "S", "N", 23, 1, "1", "2", "x")],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_newlines_do_not_split_records(spark, tmp_path, line_end):
    def write_csv(name, *lines):
        (tmp_path / name).write_bytes(
            "".join(line + line_end for line in lines).encode()
        )

    write_csv(
        "race_results.csv",
        HEADER,
        RESULT_LINE.format(1).replace('"1",', '"1\nst",'),
        RESULT_LINE.format(2),
    )
    assert_rows(
        wrangle_results(spark, str(tmp_path)).select("result_id", "laps"),
        [(1, 57), (2, 57)],
    )
    write_csv(
        "drivers.csv",
        "driverId,driverRef,code,forename,surname,dob,nationality",
        '7,r,C,F,"Van\nDyk",2000-01-02,N',
    )
    write_csv(
        "lap_times.csv",
        "raceId,driverId,lap,lapPosition,lapTime",
        '1,7,1,2,"x\n1,7,2,2,y"',
    )
    expected = [(7, "r", "C", "F", "Van\nDyk", "N", 23, 1, "1", "2", "x\n1,7,2,2,y")]
    assert_rows(join_laps_to_drivers(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("line", "is_open"),
    [('5" nail,"a,""b""",""', False), ('a,"b""', True), (',"', True)],
)
def test_multi_line_records_are_detected_only_for_unclosed_quotes(
    spark, tmp_path, line, is_open
):
    (tmp_path / "a.csv").write_text(f"{'x,' * 20_000}{line}\n")
    assert has_multi_line_records(spark, str(tmp_path)) == is_open


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    lines = ["" if number % 9 == 0 else f"line {number}" for number in range(1, 500)]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    assert_rows(
        read_lines(spark, str(tmp_path)).drop("file_name"),
        list(enumerate(lines, start=1)) * 2,
    )


def test_file_ingestion_matches_line_table_ingestion_and_counts_reconcile(
    spark, awkward_dir, tmp_path
):
    lines = read_rows(awkward_dir, "result_csv_lines")
    output = str(tmp_path / "raw")
    accepted_df = ingest_results_csv(
        spark, "", csv_path=write_csv_files(tmp_path / "in", lines), output=output
    )
    normalized_df = accepted_df.withColumn(
        "file_name", url_decode(substring_index("file_name", "/", -1))
    )
    assert_rows(normalized_df, ingest_results_csv(spark, awkward_dir).collect())

    reason_counts = Counter(
        row.reason for row in Dataset(spark, output).read(QUARANTINE_TABLE).collect()
    )
    assert reason_counts == {
        "invalid_header": 17,
        "wrong_field_count": 4,
        "malformed_quoting": 5,
    }
    n_valid_headers = 4
    assert accepted_df.count() + reason_counts.total() + n_valid_headers == sum(
        line["line_text"] != "" for line in lines
    )


def test_ingestion_loads_each_file_exactly_once_across_restarts(spark, tmp_path):
    def write_input_file(result_id):
        Path(tmp_path, "in").mkdir(exist_ok=True)
        Path(tmp_path, "in", f"{result_id}.csv").write_text(
            f"{HEADER}\n{RESULT_LINE.format(result_id)}\nbroken\n"
        )

    def run_ingestion():
        df = ingest_results_csv(
            spark, "", csv_path=str(tmp_path / "in"), output=str(tmp_path / "raw")
        )
        return sorted(row.result_id for row in df.collect())

    write_input_file(1)
    assert run_ingestion() == ["1"]
    write_input_file(2)
    with crash_before_commit(), pytest.raises(SimulatedCrash):
        run_ingestion()
    assert run_ingestion() == run_ingestion() == ["1", "2"]
    assert Dataset(spark, str(tmp_path / "raw")).read(QUARANTINE_TABLE).count() == 2


def test_listing_missing_dir_returns_empty_list(spark, tmp_path):
    assert files.list_names(spark, str(tmp_path / "absent")) == [] and not files.exists(
        spark, f"{tmp_path}/*"
    )
