"""Jobs that ingest, update and export raw race results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podiumfit.operators.merging import apply_changes
from podiumfit.racing.inputs import ingest_results
from podiumfit.sources.csv import export_table
from podiumfit.sources.datasets import Dataset, publish
from podiumfit.sources.tables import read_table


def ingest_results_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Ingest result CSV files as string columns, quarantining malformed files and lines.

    Reads from ``csv_path`` if given, otherwise from the ``result_csv_lines`` table. Each file must have the
    standard header and each line 14 well-formed fields. Files already processed for ``output`` are skipped.
    """
    return ingest_results(Dataset(spark, output), data_dir, csv_path)


def merge_result_updates(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply upserts and deletes from the update feed to the raw results and publish the merged table.

    The latest update per result is applied, with ties broken by the highest ``update_id``.
    Rows without an update have a null ``update_id``.
    """
    results, updates = (
        read_table(spark, data_dir, table)
        for table in ("race_results", "result_updates")
    )
    merged = apply_changes(
        results, updates, "result_id", ["issued_at", "update_id"], deleted="withdrawn"
    )
    return publish(merged.select(*results.columns, "update_id"), output)


def export_results_csv(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the raw results as CSV with a header and as Parquet, and return the rows read back from the CSV."""
    return export_table(read_table(spark, data_dir, "race_results"), output)
