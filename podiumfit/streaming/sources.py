"""Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from podiumfit.errors import ConfigurationError
from podiumfit.sources.csv import read_csv_stream, read_csv
from podiumfit.sources.deliveries import with_file_metadata
from podiumfit.sources.tables import (
    TABLE_SCHEMAS,
    conform_to_schema,
    to_ddl,
    detect_format,
    require_table_path,
)

FILES_PER_BATCH = 1000


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table's Parquet or CSV files as a stream with its declared schema.

    Published datasets are rejected: their commits may replace each other, so a file stream would double-count rows.
    """
    path = require_table_path(spark, data_dir, table)
    reader = _create_stream_reader(spark, files_per_batch)
    parent_dir, _, name = path.rpartition("/")
    # A file stream requires a directory or a glob. The glob also matches single-file tables.
    pattern = f"{parent_dir}/{{{name}}}"
    file_format = detect_format(spark, path)
    if file_format == "parquet":
        return reader.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(pattern)
    if file_format == "csv":
        return conform_to_schema(
            read_csv_stream(
                reader, pattern, read_csv(spark, path, multi_line=True).schema
            ),
            TABLE_SCHEMAS[table],
            path,
        )
    raise ConfigurationError(
        f"{path} is a published dataset; a stream needs a folder of plain Parquet or CSV files."
    )


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from the text files in a directory. Files must arrive complete; lines are numbered per batch."""
    return with_file_metadata(_create_stream_reader(spark, files_per_batch).text(path))
