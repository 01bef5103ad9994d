"""Ingest untrusted CSV deliveries, validating every header and line before loading.

A delivery is represented as a DataFrame of lines (``file_name``, ``line_no``, ``line_text``), so a single
large file parallelizes across the cluster as well as many small files do.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

from podiumfit.functions.csv_fields import (
    field_value,
    is_header,
    is_well_formed,
    split_fields,
)
from podiumfit.sources.datasets import MAIN_TABLE, Dataset
from podiumfit.sources.workspace import materialize

QUARANTINE_TABLE = "quarantine"
FILES_TABLE = "files"


class ValidatedLines(NamedTuple):
    """``accepted`` has ``file_name`` and one string column per field; ``rejected`` has raw lines and a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file path and split offset to each line from Spark's batch or streaming text source."""
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def _exclude_files(lines_df: DataFrame, excluded_df: DataFrame | None) -> DataFrame:
    return (
        lines_df
        if excluded_df is None
        else lines_df.join(excluded_df, "file_name", "left_anti")
    )


def number_lines(text_df: DataFrame, excluded_df: DataFrame | None = None) -> DataFrame:
    """Add per-file line numbers to the output of :func:`with_file_metadata`, skipping files in ``excluded_df``.

    Lines get consecutive IDs within each split as they are read and are materialized with them. Computing the
    offsets then shuffles only one count per split, rather than moving a whole file to one partition.
    """
    staged_df = materialize(
        _exclude_files(
            text_df.withColumn("line_id", monotonically_increasing_id()), excluded_df
        )
    )
    preceding_splits = (
        Window.partitionBy("file_name")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_line_no = coalesce(F.sum("n_lines").over(preceding_splits), lit(0)) + 1
    offsets_df = (
        staged_df.groupBy("file_name", "split_start")
        .agg(F.min("line_id").alias("first_id"), count("*").alias("n_lines"))
        .select(
            "file_name", "split_start", (first_line_no - col("first_id")).alias("shift")
        )
    )
    return staged_df.join(offsets_df, ["file_name", "split_start"]).select(
        "file_name", (col("line_id") + col("shift")).alias("line_no"), "line_text"
    )


def read_lines(
    spark: SparkSession, path: str, excluded_df: DataFrame | None = None
) -> DataFrame:
    """Read the files at a path or URI as numbered lines, skipping files in ``excluded_df``."""
    return number_lines(with_file_metadata(spark.read.text(path)), excluded_df)


def validate_headers(lines_df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Return ``n_lines`` and ``header_ok`` for each file. ``column_map`` maps header names to column names."""
    starts_with_header = (col("line_no") == 1) & is_header(
        col("line_text"), list(column_map)
    )
    return lines_df.groupBy("file_name").agg(
        count("*").alias("n_lines"), bool_or(starts_with_header).alias("header_ok")
    )


def validate_lines(
    lines_df: DataFrame, headers_df: DataFrame, column_map: Mapping[str, str]
) -> ValidatedLines:
    """Accept well-formed data lines from files with a valid header and reject the rest, ignoring empty lines."""
    line = col("line_text")
    header_ok = col("header_ok")
    body_df = (
        lines_df.filter(line != "")
        .join(headers_df, "file_name")
        .filter(~header_ok | (col("line_no") != 1))
    )
    is_valid = header_ok & is_well_formed(line, len(column_map))
    fields = col("fields")
    accepted_df = (
        body_df.filter(is_valid)
        .select("file_name", split_fields(line).alias("fields"))
        .select(
            "file_name",
            *(
                field_value(fields[i]).alias(name)
                for i, name in enumerate(column_map.values())
            ),
        )
    )
    reason = (
        when(~header_ok, "invalid_header")
        .when(is_well_formed(line), "wrong_field_count")
        .otherwise("malformed_quoting")
    )
    rejected_df = body_df.filter(~is_valid).select(
        "file_name", "line_no", "line_text", reason.alias("reason")
    )
    return ValidatedLines(accepted_df, rejected_df)


def ingest(
    source: str | DataFrame, column_map: Mapping[str, str], target: Dataset
) -> DataFrame:
    """Incrementally load new files into ``target`` and return all of its accepted rows.

    ``source`` is the path or URI of the files, or a DataFrame of their lines. The accepted rows and the
    ``quarantine`` and ``files`` tables are written in one commit, so after a restart each file is either
    already fully loaded or reloaded from the beginning.
    """
    spark = target.spark
    loaded_df = (
        target.read(FILES_TABLE, "file_name string") if target.commits() else None
    )
    lines_df = (
        read_lines(spark, source, loaded_df)
        if isinstance(source, str)
        else _exclude_files(source, loaded_df)
    )
    headers_df = validate_headers(lines_df, column_map)
    with target.commit() as commit:
        commit.write({FILES_TABLE: headers_df})
        validated = validate_lines(
            lines_df,
            spark.read.schema(headers_df.schema).parquet(commit.path(FILES_TABLE)),
            column_map,
        )
        commit.write(
            {MAIN_TABLE: validated.accepted, QUARANTINE_TABLE: validated.rejected}
        )
    return target.read(schema=validated.accepted.schema)


def fingerprint_loaded_files(target: Dataset) -> str:
    """Return a fingerprint of the file names loaded into ``target``. It changes whenever a new file is loaded."""
    n_files, names_hash = (
        target.read(FILES_TABLE, "file_name string")
        .selectExpr("count(*)", "bit_xor(xxhash64(*))")
        .first()
    )
    return f"{n_files}-files-{names_hash}"
