"""Readers that load and prepare race results as job inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from podiumfit.operators.splitting import Split
from podiumfit.racing.results import (
    CLEANED_COLUMNS,
    RESULTS_COLUMN_MAPPING,
    FINISH_POSITION_DESIGN,
    clean_results,
    parse_integer_columns,
)
from podiumfit.regression.moments import Design
from podiumfit.sources.datasets import Dataset
from podiumfit.sources.deliveries import ingest
from podiumfit.sources.tables import (
    TABLE_SCHEMAS,
    conform_to_schema,
    load,
    read_table,
    require_table_path,
)


def read_cleaned(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = CLEANED_COLUMNS,
    path: str | None = None,
) -> DataFrame:
    """Return ``columns`` of the cleaned results. Only those and ``fastest_lap_time`` are read or required."""
    columns = list(dict.fromkeys(columns))
    raw_results = read_table(
        spark, data_dir, "race_results", [*columns, "fastest_lap_time"], path=path
    )
    return clean_results(raw_results, columns)


def read_model_rows(
    spark: SparkSession,
    data_dir: str,
    design: Design = FINISH_POSITION_DESIGN,
    also: Sequence[str] = (),
) -> DataFrame:
    """Read cleaned results with ``result_id``, the design's columns and those in ``also``, keeping rows with nulls."""
    return read_cleaned(spark, data_dir, ["result_id", *design.columns, *also])


def read_season_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return :func:`read_model_rows` with a ``season`` column, dropping races whose season is unknown."""
    seasons = read_table(spark, data_dir, "races", ["race_id", "season"]).dropna()
    return read_model_rows(spark, data_dir).join(seasons, "race_id")


def read_design_rows(
    spark: SparkSession, data_dir: str, table: str | None, design: Design, split: Split
) -> DataFrame:
    """Read the design's columns and split key from all rows of ``table``, or from the cleaned results if it is None.

    String design columns are parsed as integers for tables in ``TABLE_SCHEMAS`` and as doubles for other tables.
    """
    if table is None:
        return read_model_rows(spark, data_dir, design, [split.key])
    columns = list(dict.fromkeys([split.key, *design.columns]))
    if table in TABLE_SCHEMAS:
        df = read_table(spark, data_dir, table, columns)
        string_columns = [
            name for name in design.columns if TABLE_SCHEMAS[table][name] == "string"
        ]
        return parse_integer_columns(df, string_columns) if string_columns else df
    df = load(spark, require_table_path(spark, data_dir, table))
    key_type = dict(df.dtypes).get(split.key, "string")
    return conform_to_schema(
        df,
        {name: key_type if name == split.key else "double" for name in columns},
        table,
    )


def ingest_results(
    target: Dataset, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Ingest result CSV files from ``csv_path`` if given, otherwise from the ``result_csv_lines`` table."""
    return ingest(
        csv_path or read_table(target.spark, data_dir, "result_csv_lines"),
        RESULTS_COLUMN_MAPPING,
        target,
    )
