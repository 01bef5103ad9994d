"""Exact incremental refitting of a model as training rows are inserted, updated and deleted.

Moments are stored per fixed-width key range. After the first batch, an update rereads only its own range
via predicate pushdown, regardless of table size. Spark then pools the stored moments. Moments are never
subtracted, so deleting an outlier leaves no residual rounding error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, shiftright

from podiumfit.functions.names import column
from podiumfit.operators.key_ranges import key_range_filter
from podiumfit.operators.merging import apply_changes, get_latest_rows
from podiumfit.regression.model import COEFFICIENT_SCHEMA, Settings, fit
from podiumfit.regression.moment_tables import (
    MOMENTS_SCHEMA,
    compute_moments_by_part,
    pooled,
)
from podiumfit.regression.moments import Design, Moments
from podiumfit.sources.datasets import MAIN_TABLE, Commit, Dataset
from podiumfit.sources.inline import inline_table
from podiumfit.streaming.sinks import MAX_LIVE_COMMITS, run_foreach_batch

_CHANGES, _MOMENTS = "changes", "range_moments"

# Ranges much smaller than a Parquet row group do not reduce I/O.
RANGE_BITS = 16


@dataclass(frozen=True)
class IncrementalFit:
    """A model fitted on the static table ``base`` with a change feed of full row versions applied.

    For each integer ``key``, the change with the highest ``version`` applies; it deletes the row if ``deleted`` is
    true. ``prepare`` transforms the current rows into rows with the key and the design's columns. The
    coefficients are published to ``target`` after every batch. Increase ``range_bits`` if the keys are sparse.
    """

    base: DataFrame
    key: str
    version: Sequence[str]
    deleted: str
    prepare: Callable[[DataFrame], DataFrame]
    design: Design
    settings: Settings
    target: Dataset
    range_bits: int = RANGE_BITS

    def follow(self, changes: DataFrame) -> DataFrame:
        """Apply all available changes from the stream and return the current coefficients."""
        # The stored moments are only valid for these files, columns and ranges.
        fingerprint = repr(
            (sorted(self.base.inputFiles()), self.design, self.range_bits)
        )
        self.target.pin(
            "base table or design", hashlib.sha256(fingerprint.encode()).hexdigest()
        )
        self.target.declare_keys(["position"])
        self.target.declare_keys(["part"], _MOMENTS)
        projected = changes.select(*self.base.columns, *self.version, self.deleted)
        run_foreach_batch(
            projected.writeStream,
            lambda batch, batch_id: self._apply(batch, batch_id + 1),
            self.target,
            1,
        )
        if not self.target.commits():
            self._apply(inline_table(self.target.spark, [], projected.schema), 0)
        coefficients = self.target.read_latest(schema=COEFFICIENT_SCHEMA)
        if coefficients.isEmpty():
            Moments.empty(self.design).require_rows("training set")
        return coefficients

    def _apply(self, batch: DataFrame, number: int) -> None:
        if number <= self.target.latest_number():
            return
        stored_changes = self.target.read(_CHANGES, batch.schema)
        stored_moments = self.target.read(_MOMENTS, MOMENTS_SCHEMA)
        should_compact = len(self.target.commits()) >= MAX_LIVE_COMMITS
        with self.target.commit(replace=should_compact, number=number) as commit:
            latest_changes = get_latest_rows(
                stored_changes.union(batch) if should_compact else batch,
                [self.key],
                self.version,
            )
            new_moments = self._moments_around(
                batch,
                stored_changes.union(
                    _write_and_read_back(commit, _CHANGES, latest_changes)
                ),
            )
            new_moments = _write_and_read_back(
                commit,
                _MOMENTS,
                (
                    _upsert_parts(stored_moments, new_moments)
                    if should_compact
                    else new_moments
                ),
            )
            train = pooled(_upsert_parts(stored_moments, new_moments), self.design)
            coefficients = (
                fit(train, self.settings).coefficients() if train.count else []
            )
            commit.write(
                {
                    MAIN_TABLE: inline_table(
                        self.target.spark, coefficients, COEFFICIENT_SCHEMA
                    )
                }
            )

    def _moments_around(self, batch: DataFrame, changes: DataFrame) -> DataFrame:
        """Recompute the moments of the key ranges affected by a batch, or of all ranges for the first batch."""
        range_id = coalesce(
            shiftright(column(self.key).cast("bigint"), self.range_bits), lit(-(2**63))
        ).alias("part")

        def build_snapshot(base: DataFrame, change_log: DataFrame) -> DataFrame:
            return self.prepare(
                apply_changes(base, change_log, self.key, self.version, self.deleted)
            ).select("*", range_id)

        if not self.target.commits():
            return compute_moments_by_part(
                build_snapshot(self.base, changes), self.design
            )
        range_filter = key_range_filter(batch, self.key, self.range_bits)
        affected_ranges = batch.select(range_id).distinct()
        snapshot = build_snapshot(
            self.base.filter(range_filter), changes.filter(range_filter)
        )
        # A range that is now empty gets a zero count, which overwrites its stored moments.
        return affected_ranges.join(
            compute_moments_by_part(snapshot, self.design), "part", "left"
        ).fillna({"n_rows": 0})


def _write_and_read_back(commit: Commit, table: str, df: DataFrame) -> DataFrame:
    commit.write({table: df})
    return df.sparkSession.read.schema(df.schema).parquet(commit.path(table))


def _upsert_parts(stored: DataFrame, updates: DataFrame) -> DataFrame:
    return stored.join(updates, "part", "left_anti").unionByName(updates)
