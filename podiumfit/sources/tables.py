"""The input tables: their columns, and how to load them from Parquet, CSV or a published dataset."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from podiumfit.errors import MissingInputError
from podiumfit.functions.names import column
from podiumfit.functions.numbers import lenient_integer
from podiumfit.sources import files
from podiumfit.sources.csv import read_csv, read_lossless_csv
from podiumfit.sources.datasets import Dataset


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


_RESULT_SCHEMA = {
    **_columns_of_type("bigint", "result_id", "race_id", "driver_id", "constructor_id"),
    **_columns_of_type(
        "string",
        "grid",
        "position_text",
        "position_order",
        "points",
        "laps",
        "fastest_lap",
    ),
    **_columns_of_type(
        "string", "fastest_lap_time", "fastest_lap_speed", "status_id", "remarks"
    ),
}

TABLE_SCHEMAS: Mapping[str, Mapping[str, str]] = {
    "race_results": _RESULT_SCHEMA,
    "result_updates": {
        "update_id": "bigint",
        "issued_at": "timestamp_ntz",
        "withdrawn": "boolean",
        **_RESULT_SCHEMA,
    },
    "result_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "lap_times": {
        **_columns_of_type("bigint", "race_id", "driver_id"),
        **_columns_of_type("string", "lap", "lap_position", "lap_time"),
    },
    "pit_stops": {
        **_columns_of_type("bigint", "race_id", "driver_id"),
        **_columns_of_type("string", "stop_no", "lap", "clock_time", "duration"),
    },
    "drivers": {
        "driver_id": "bigint",
        **_columns_of_type(
            "string", "driver_ref", "code", "forename", "surname", "dob", "nationality"
        ),
    },
    "races": {
        "race_id": "bigint",
        "season": "int",
        **_columns_of_type(
            "string", "race_name", "circuit_ref", "race_date", "start_time", "time_zone"
        ),
    },
    "house_listings": {
        "listing_id": "bigint",
        "bedrooms": "int",
        "bathrooms": "double",
        "price": "double",
    },
    "tracked_runs": {
        "run_id": "string",
        "experiment_id": "bigint",
        **_columns_of_type("string", "parent_run_id", "run_name", "run_status"),
        **_columns_of_type("timestamp_ntz", "started_at", "ended_at"),
    },
    "run_params": _columns_of_type("string", "run_id", "param_key", "param_value"),
    "run_metrics": {
        **_columns_of_type("string", "run_id", "metric_key"),
        "metric_value": "double",
        "logged_at": "timestamp_ntz",
    },
    "run_models": {
        "model_id": "bigint",
        **_columns_of_type("string", "run_id", "artifact_path"),
        "saved_at": "timestamp_ntz",
        "intercept": "double",
        "weights": "array<struct<feature:string,coefficient:double>>",
    },
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def find_table(spark: SparkSession, data_dir: str, table: str) -> str | None:
    """Return the first of ``<table>.parquet``, ``<table>.csv`` and ``<table>`` that exists in ``data_dir``, or None."""
    paths = (f"{data_dir}/{table}{suffix}" for suffix in (".parquet", ".csv", ""))
    return next((path for path in paths if files.exists(spark, path)), None)


def require_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Like :func:`find_table`, but raise :class:`MissingInputError` if the table does not exist."""
    if path := find_table(spark, data_dir, table):
        return path
    raise MissingInputError(f"There is no table '{table}' in {data_dir}.")


def detect_format(spark: SparkSession, path: str) -> str:
    """Detect the format at ``path``: ``dataset``, ``export`` (an export's CSV directory), ``csv`` or ``parquet``."""
    if not path.endswith(".parquet"):
        if files.exists(spark, f"{path}/_commits"):
            return "dataset"
        if files.exists(spark, f"{path}/commit=*/*.csv"):
            return "export"
        if re.search(r"\.csv(\.\w+)?$", path) or files.exists(spark, f"{path}/*.csv*"):
            return "csv"
    return "parquet"


def load(spark: SparkSession, path: str) -> DataFrame:
    """Whatever lies at ``path``: Parquet files, headered ``.csv`` files, a published dataset or an export."""
    source_format = detect_format(spark, path)
    if source_format == "dataset":
        dataset = Dataset(spark, path)
        return dataset.read("parquet") if dataset.paths("parquet") else dataset.read()
    if source_format == "export":
        return read_lossless_csv(spark, path).drop("commit")
    return read_csv(spark, path) if source_format == "csv" else spark.read.parquet(path)


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], source: str = "The input"
) -> DataFrame:
    """Select, rename and cast columns to match ``schema``.

    Name matching ignores case and punctuation, so ``DriverId`` resolves to ``driver_id``. Values that
    cannot be cast become null, and missing columns raise an error.
    """

    def normalize_name(name: str) -> str:
        return re.sub(r"[\W_]", "", name.lower())

    source_types = dict(df.dtypes)
    name_lookup = {normalize_name(name): name for name in source_types}
    resolved = {
        name: name if name in source_types else name_lookup.get(normalize_name(name))
        for name in schema
    }
    if missing := [
        name for name, source_name in resolved.items() if source_name is None
    ]:
        raise MissingInputError(
            f"{source} lacks the columns {missing}; it has {df.columns}."
        )

    def conform_column(name: str) -> Column | str:
        source_name = resolved[name]
        target_type = schema[name]
        if source_types[source_name] == target_type:
            return name if source_name == name else column(source_name).alias(name)
        if source_types[source_name] == "string" and target_type in ("int", "bigint"):
            return lenient_integer(column(source_name), target_type).alias(name)
        return column(source_name).try_cast(target_type).alias(name)

    return (
        df
        if df.dtypes == list(schema.items())
        else df.select([conform_column(name) for name in schema])
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str] = (),
    *,
    path: str | None = None,
) -> DataFrame:
    """Read a table in :data:`TABLE_SCHEMAS`, or only its given ``columns``, from ``data_dir`` or an explicit ``path``."""
    schema = TABLE_SCHEMAS[table]
    if unknown := [name for name in columns if name not in schema]:
        raise MissingInputError(f"The table '{table}' has no columns {unknown}.")
    path = path or require_table_path(spark, data_dir, table)
    return conform_to_schema(
        load(spark, path), {name: schema[name] for name in columns or schema}, path
    )
