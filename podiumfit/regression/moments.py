"""Row counts, means and covariances: the sufficient statistics for a least-squares fit."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from podiumfit.errors import ConfigurationError, EmptyDataError, FitError
from podiumfit.operators.cleaning import is_complete
from podiumfit.regression.solver import compute_mean_and_covariance
from podiumfit.regression.sums import compute_group_sums

MAX_SUMMARY_GROUPS = 10_000

_MAX_SUM = 1e280


@dataclass(frozen=True)
class Design:
    """The label column and ordered feature columns of a model."""

    label: str
    features: tuple[str, ...]

    def __post_init__(self) -> None:
        object.__setattr__(self, "features", tuple(self.features))
        if not self.features or len(set(self.columns)) < len(self.columns):
            raise ConfigurationError(
                f"A design needs features that differ from each other and the label: {self}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        """The features followed by the label. All mean vectors and covariance matrices use this order."""
        return (*self.features, self.label)


@dataclass(frozen=True, eq=False)
class Moments:
    """The row count, means and population covariances of a dataset."""

    design: Design
    count: int
    mean: np.ndarray
    cov: np.ndarray

    @classmethod
    def empty(cls, design: Design) -> Moments:
        n_cols = len(design.columns)
        return cls(design, 0, np.zeros(n_cols), np.zeros((n_cols, n_cols)))

    @classmethod
    def from_sums(cls, design: Design, count: int, origin, sums, products) -> Moments:
        """Build moments from the sums described in :func:`~podiumfit.regression.solver.compute_mean_and_covariance`."""
        if not (np.abs(products) < _MAX_SUM).all():
            raise FitError(
                f"Values of {list(design.columns)} are so large that their squares overflow."
            )
        return cls(
            design, count, *compute_mean_and_covariance(count, origin, sums, products)
        )

    @property
    def std(self) -> np.ndarray:
        return np.sqrt(np.maximum(np.diag(self.cov), 0))

    def select(self, features: Sequence[str], label: str | None = None) -> Moments:
        """Return the moments for a subset of the columns, keeping the same label by default."""
        design = Design(label or self.design.label, tuple(features))
        indices = [self.design.columns.index(name) for name in design.columns]
        return Moments(
            design, self.count, self.mean[indices], self.cov[np.ix_(indices, indices)]
        )

    def require_rows(self, dataset_name: str) -> Moments:
        """Return ``self``, or raise :class:`EmptyDataError` naming ``dataset_name`` if there are no rows."""
        if self.count == 0:
            raise EmptyDataError(
                f"The {dataset_name} is empty: none of its rows has all of {list(self.design.columns)}."
            )
        return self

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two disjoint datasets (Chan, Golub and LeVeque, 1983)."""
        if self.count == 0 or other.count == 0:
            return self if self.count else other
        count = self.count + other.count
        self_weight = self.count / count
        other_weight = other.count / count
        delta = other.mean - self.mean
        cov = (
            self_weight * self.cov
            + other_weight * other.cov
            + self_weight * other_weight * np.outer(delta, delta)
        )
        return Moments(self.design, count, self.mean + other_weight * delta, cov)


@dataclass(frozen=True)
class MomentSummary:
    """Moments for each non-empty group, and the number of rows skipped for a missing value or group key."""

    design: Design
    groups: Mapping[Hashable, Moments]
    n_skipped: int = 0

    def __getitem__(self, group: Hashable) -> Moments:
        return self.groups.get(group) or Moments.empty(self.design)

    def pooled(self, groups: Iterable[Hashable] | None = None) -> Moments:
        """Pool the moments of the given groups, or of all groups by default."""
        return sum(
            (self[group] for group in (self.groups if groups is None else groups)),
            Moments.empty(self.design),
        )


def summarize_moments(
    df: DataFrame, design: Design, by: Column | None = None
) -> MomentSummary:
    """Collect moments to the driver for a few large groups, such as subsets, folds or seasons.

    Rows with a null, NaN or infinite value, or with a null group key, are counted and skipped.
    """

    def materialize_on_driver(aggregated_df: DataFrame) -> DataFrame:
        arrow_table = aggregated_df.limit(MAX_SUMMARY_GROUPS + 1).toArrow()
        if arrow_table.num_rows > MAX_SUMMARY_GROUPS:
            raise ConfigurationError(
                f"More than {MAX_SUMMARY_GROUPS} groups; fit_per_group handles any number."
            )
        return df.sparkSession.createDataFrame(arrow_table, aggregated_df.schema)

    keyed_df = df.withColumn(
        "_group", when(is_complete(df, design.columns), lit(0) if by is None else by)
    )
    sums_df = compute_group_sums(
        keyed_df,
        design.columns,
        ["_group"],
        materialize_on_driver,
        ignore=col("_group").isNull(),
    )
    totals = {row["_group"]: row for row in sums_df.collect()}
    skipped = totals.pop(None, None)
    moments_by_group = {
        group: Moments.from_sums(design, *totals[group][1:]) for group in sorted(totals)
    }
    return MomentSummary(design, moments_by_group, skipped.n_rows if skipped else 0)
