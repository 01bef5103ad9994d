"""Streaming validation, cleaning and deduplication of CSV deliveries."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from podiumfit.sources.datasets import MAIN_TABLE, Dataset
from podiumfit.sources.deliveries import (
    QUARANTINE_TABLE,
    validate_headers,
    validate_lines,
    number_lines,
)
from podiumfit.sources.inline import inline_table
from podiumfit.sources.tables import to_ddl
from podiumfit.sources.workspace import materialize
from podiumfit.streaming.distinct import first_arrivals
from podiumfit.streaming.sinks import compact_commits, run_foreach_batch


def clean_deliveries(
    lines_df: DataFrame,
    column_map: Mapping[str, str],
    clean_fn: Callable[[DataFrame], DataFrame],
    key: str,
    target: Dataset,
) -> DataFrame:
    """Clean and deduplicate rows from incoming files, append them to ``target``, and return the full table.

    ``clean_fn`` receives the accepted rows, with every column in ``column_map`` as a string. Rejected lines are
    quarantined in the same commit. The target table serves as the deduplication state; see :mod:`.distinct`.
    """
    raw_schema = to_ddl(dict.fromkeys(["file_name", *column_map.values()], "string"))
    schema = clean_fn(inline_table(target.spark, [], raw_schema)).schema

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= target.latest_number():
            return
        compact_commits(target, {MAIN_TABLE: key, QUARANTINE_TABLE: "file_name"})
        numbered_df = (
            batch_df if "line_no" in batch_df.columns else number_lines(batch_df)
        )
        validated = validate_lines(
            numbered_df,
            materialize(validate_headers(numbered_df, column_map)),
            column_map,
        )
        new_rows_df = first_arrivals(clean_fn(validated.accepted), target, key)
        with target.commit(number=batch_id) as commit:
            commit.write(
                {MAIN_TABLE: new_rows_df, QUARANTINE_TABLE: validated.rejected}
            )

    run_foreach_batch(lines_df.writeStream, append_batch, target)
    return target.read(schema=schema)
