"""Reproducible train, validation and test splits.

``DataFrame.randomSplit`` sorts every partition and moves rows between subsets whenever the partitioning
changes. This module assigns each row by a hash of its key, which is deterministic and needs no sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, least, lit, try_divide, when

from podiumfit.errors import ConfigurationError
from podiumfit.functions.hashing import (
    key_hash_fraction,
    is_key_hash_below,
    row_hash_fraction,
)
from podiumfit.functions.names import column

TRAIN, TEST = "train", "test"
FIT, VALIDATION = "fit", "validation"

DEFAULT_SEED = 12345
DEFAULT_WEIGHTS = (0.9, 0.1)


def _train_fraction(weights: Sequence[float]) -> float:
    if len(weights) != 2 or min(weights) < 0 or not sum(weights) > 0:
        raise ConfigurationError(
            f"A split takes two non-negative weights with a positive sum, not {weights}."
        )
    return weights[0] / sum(weights)


@dataclass(frozen=True)
class Split:
    """A hash-based split on ``key``. Rows with the same key share a subset; rows with a null key are unassigned.

    ``weights`` sets the train/test ratio. Training rows are split further using independent hashes:
    into fit and validation rows by ``holdout_weights``, and into ``n_folds`` folds.
    """

    key: str
    weights: Sequence[float] = DEFAULT_WEIGHTS
    seed: int = DEFAULT_SEED
    holdout_weights: Sequence[float] = DEFAULT_WEIGHTS
    n_folds: int = 10

    def __post_init__(self) -> None:
        _train_fraction(self.weights)
        _train_fraction(self.holdout_weights)
        if self.n_folds < 2:
            raise ConfigurationError(
                f"Cross-validation needs at least two folds, not {self.n_folds}."
            )

    def _below(self, tag: str, weights: Sequence[float]) -> Column:
        return is_key_hash_below(
            column(self.key), tag, self.seed, _train_fraction(weights)
        )

    def is_train(self) -> Column:
        return self._below("split", self.weights)

    def is_test(self) -> Column:
        return ~self.is_train()

    def is_validation(self) -> Column:
        return ~self._below("validation", self.holdout_weights) & self.is_train()

    def label(
        self, train: Column | str = TRAIN, test: str | int | None = TEST
    ) -> Column:
        """Return ``train`` for training rows and ``test`` for test rows."""
        return when(self.is_train(), train).when(column(self.key).isNotNull(), test)

    def holdout_role(self) -> Column:
        """Return the row's holdout role, ``FIT`` or ``VALIDATION``. Only meaningful for training rows."""
        return when(self._below("validation", self.holdout_weights), FIT).otherwise(
            VALIDATION
        )

    def fold(self) -> Column:
        """Return the row's 0-based cross-validation fold index."""
        return floor(
            key_hash_fraction(column(self.key), "fold", self.seed) * self.n_folds
        ).cast("int")

    def training_step(self, n_steps: int) -> Column:
        """Assign each training row to one of ``n_steps`` equal-width hash buckets, numbered from 1."""
        hash_fraction = key_hash_fraction(column(self.key), "split", self.seed)
        step = (
            floor(
                try_divide(hash_fraction * n_steps, lit(_train_fraction(self.weights)))
            )
            + 1
        )
        return least(step, lit(n_steps)).cast("int")


def assign_subsets(df: DataFrame, split: Split) -> DataFrame:
    """Add ``subset`` and, for training rows, ``holdout_role`` and ``fold``."""
    is_train = col("subset") == TRAIN
    return df.withColumn("subset", split.label()).withColumns(
        {
            "holdout_role": when(is_train, split.holdout_role()),
            "fold": when(is_train, split.fold()),
        }
    )


def split_keyless(
    df: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``subset`` based on a hash of the whole row, so duplicate rows are assigned to the same subset."""
    hash_fraction = row_hash_fraction([column(name) for name in df.columns], seed)
    return df.withColumn(
        "subset", when(hash_fraction < _train_fraction(weights), TRAIN).otherwise(TEST)
    )
