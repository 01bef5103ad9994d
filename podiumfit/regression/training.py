"""Convenience functions for training a model on a DataFrame and scoring held-out rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from podiumfit.operators.cleaning import filter_complete_rows
from podiumfit.operators.splitting import TEST, TRAIN, Split
from podiumfit.regression.model import LinearModel, Settings, fit
from podiumfit.regression.moments import Design, Moments, summarize_moments

logger = logging.getLogger(__name__)


def train_test_moments(
    df: DataFrame, design: Design, split: Split
) -> tuple[Moments, Moments]:
    """Compute the moments of the training and test sets. Raise if the training set is empty."""
    summary = summarize_moments(df, design, split.label())
    train, test = summary[TRAIN], summary[TEST]
    logger.info(
        "%d training rows, %d test rows, %d left out for a missing or unreadable value",
        train.count,
        test.count,
        summary.n_skipped,
    )
    return train.require_rows("training set"), test


def train_model(
    df: DataFrame, design: Design, split: Split, settings: Settings
) -> LinearModel:
    """Fit one model on the complete training rows of ``df``."""
    train, _ = train_test_moments(df, design, split)
    return fit(train, settings)


def predict_labelled(df: DataFrame, model: LinearModel, label: str) -> DataFrame:
    """Filter to rows that have the label and all of the model's features, and append ``prediction``."""
    return model.predict(filter_complete_rows(df, [*model.features, label]))
