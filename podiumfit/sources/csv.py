"""Read and write CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, to_json
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from podiumfit.functions.names import column
from podiumfit.sources.datasets import Dataset
from podiumfit.sources.inline import as_struct

# RFC 4180 quoting: backslashes are literal, and leading and trailing whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches zero or more complete fields followed by an unterminated quoted field.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)

# Spark's default formats truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV files cannot be split across tasks, so cap the size of exported files.
ROWS_PER_EXPORT_FILE = 1_000_000


def _read(
    spark: SparkSession, path: str, schema: StructType | str | None, **options
) -> DataFrame:
    return spark.read.options(**{**_DIALECT, "enforceSchema": False, **options}).csv(
        path, schema=schema
    )


def has_multi_line_records(spark: SparkSession, path: str) -> bool:
    """Return whether any line in the comma-delimited files at ``path`` ends inside a quoted value."""
    line = col("value")
    return (
        not spark.read.text(path)
        .filter(line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN))
        .isEmpty()
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    multi_line: bool | None = None,
    **options,
) -> DataFrame:
    """Read CSV files with a header row from a path or URI. Columns are strings unless ``schema`` sets their types.

    Empty fields are read as null and ``\\N`` is kept as a literal. A file with a mismatched header raises an
    error instead of being read by position. ``options`` are passed to Spark's reader.

    Files are split across tasks unless a quoted value contains a line break, in which case each file is read by one
    task to keep records intact. Detecting this takes an extra scan; set ``multi_line`` explicitly to skip it.
    """
    if multi_line is None:
        multi_line = has_multi_line_records(spark, path)
    return _read(spark, path, schema, **{"multiLine": multi_line, **options})


def read_csv_stream(
    reader: DataStreamReader, path: str, schema: StructType
) -> DataFrame:
    """Stream CSV files whose header matches ``schema``, in multiline mode since future contents are unknown."""
    return reader.options(**_DIALECT, enforceSchema=False, multiLine=True).csv(
        path, schema=schema
    )


def _nested_fields(schema: StructType) -> list[StructField]:
    return [
        field
        for field in schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]


def write_lossless_csv(df: DataFrame, path: str) -> None:
    """Write CSV files that round-trip through :func:`read_lossless_csv`, except that empty strings become null.

    CSV does not support nested types, so arrays, maps and structs are serialized as JSON.
    """
    flat_df = df.withColumns(
        {
            field.name: to_json(column(field.name), _TIMESTAMP_OPTIONS)
            for field in _nested_fields(df.schema)
        }
    )
    options = {
        "lineSep": "\n",
        "quoteAll": True,
        "maxRecordsPerFile": ROWS_PER_EXPORT_FILE,
    }
    flat_df.write.options(**_DIALECT, **_TIMESTAMP_OPTIONS, **options).csv(path)


def read_lossless_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read files written by :func:`write_lossless_csv`, preserving line breaks inside values."""
    options = {"multiLine": True, "lineSep": "\n", **_TIMESTAMP_OPTIONS}
    if schema is None:
        return _read(spark, path, None, **options)
    schema = as_struct(schema)
    nested = _nested_fields(schema)
    flat_schema = StructType(
        [
            StructField(field.name, StringType()) if field in nested else field
            for field in schema
        ]
    )
    parsed_cols = {
        field.name: from_json(column(field.name), field.dataType, _TIMESTAMP_OPTIONS)
        for field in nested
    }
    return _read(spark, path, flat_schema, **options).withColumns(parsed_cols)


def export_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Publish ``df`` as the ``csv`` and ``parquet`` tables of one dataset, and read the CSV files back.

    Both tables are replaced in the same commit, so they always contain the same rows.
    """
    spark = df.sparkSession
    with Dataset(spark, path).commit(replace=True) as commit:
        df.write.parquet(commit.path("parquet"))
        write_lossless_csv(
            spark.read.schema(df.schema).parquet(commit.path("parquet")),
            commit.path("csv"),
        )
    return read_lossless_csv(spark, commit.published_path("csv"), df.schema)
