"""Helpers for writing small input tables and reading tables without Spark."""

import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from podiumfit.sources.tables import TABLE_SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    TABLE_SCHEMAS["run_models"]["weights"]: pa.list_(
        pa.struct({"feature": pa.string(), "coefficient": pa.float64()})
    ),
}


def write_tables(data_dir, **tables) -> str:
    """Append one Parquet file to each named table in ``data_dir``. Rows are dicts; omitted columns are null."""
    for name, rows in tables.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[data_type]
                for column, data_type in TABLE_SCHEMAS[name].items()
            }
        )
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, name) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_sql(data_dir, sql) -> list[dict]:
    """Run DuckDB SQL over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def write_csv_files(output_dir, lines) -> str:
    """Reconstruct CSV files in ``output_dir`` from ``result_csv_lines`` rows."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for line in sorted(lines, key=lambda line: line["line_no"]):
        with open(Path(output_dir, line["file_name"]), "a", encoding="utf-8") as file:
            file.write(line["line_text"] + "\n")
    return str(output_dir)
