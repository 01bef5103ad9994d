"""Hyperparameter search. A full search, including the refit and test evaluation, takes one pass over the data.

The exception is MAE, which cannot be derived from moments and requires rescanning the holdout rows.
"""

from __future__ import annotations

import itertools
import statistics
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from podiumfit.errors import ConfigurationError, EmptyDataError, FitError
from podiumfit.operators.cleaning import filter_complete_rows
from podiumfit.operators.splitting import FIT, TEST, VALIDATION, Split
from podiumfit.regression.metrics import evaluate_models, loss_sign
from podiumfit.regression.model import (
    LEAST_SQUARES,
    LinearModel,
    Settings,
    fit,
    fit_many,
)
from podiumfit.regression.moments import (
    Design,
    Moments,
    MomentSummary,
    summarize_moments,
)

_TEST_FOLD = -1


def grid(
    base: Settings = LEAST_SQUARES, **param_grid: Sequence
) -> tuple[Settings, ...]:
    """Return the Cartesian product of the given :class:`Settings` values, with the last parameter varying fastest."""
    return tuple(
        replace(base, **dict(zip(param_grid, values)))
        for values in itertools.product(*param_grid.values())
    )


@dataclass(frozen=True)
class Trial:
    """A candidate's grid index, settings, fitted model and holdout ``metrics`` (None where undefined)."""

    param_id: int
    settings: Settings
    model: LinearModel
    metrics: Mapping[str, float | None]

    @property
    def rmse(self) -> float | None:
        return self.metrics["rmse"]


@dataclass(frozen=True)
class SearchResult:
    """All trials, the best trial, its ``model`` refit on the full training set, and that model's ``test_metrics``."""

    trials: Sequence[Trial]
    best: Trial
    model: LinearModel
    test_metrics: Mapping[str, float | None]

    @property
    def test_rmse(self) -> float | None:
        return self.test_metrics["rmse"]


def evaluate_on_holdout(
    models: Sequence[LinearModel],
    holdout: Moments,
    metric: str = "rmse",
    holdout_df: DataFrame | None = None,
) -> list[dict[str, float | None]]:
    """Compute each model's RMSE and ``metric`` from the ``holdout`` moments. Only MAE requires ``holdout_df``."""
    loss_sign(metric)
    rmses = [model.rmse(holdout) for model in models]
    variance = float(holdout.cov[-1, -1])
    if holdout.count == 0 or metric == "rmse" or not models:
        values = rmses
    elif metric == "mae":
        scores = evaluate_models(
            filter_complete_rows(holdout_df, holdout.design.columns),
            holdout.design.label,
            models,
        )
        values = [score[metric] for score in scores]
    elif metric == "mse":
        values = [rmse**2 for rmse in rmses]
    else:
        values = [1 - rmse**2 / variance if variance > 0 else None for rmse in rmses]
    return [{"rmse": rmse, metric: value} for rmse, value in zip(rmses, values)]


def run_trials(
    train: Moments,
    holdout: Moments,
    candidates: Sequence[Settings],
    metric: str = "rmse",
    holdout_df: DataFrame | None = None,
) -> list[Trial]:
    """Fit every candidate on ``train`` and score it on ``holdout`` with :func:`evaluate_on_holdout`."""
    models = fit_many([(train, settings) for settings in candidates])
    scores = evaluate_on_holdout(models, holdout, metric, holdout_df)
    return [
        Trial(index, *fields)
        for index, fields in enumerate(zip(candidates, models, scores))
    ]


def _refit_best(
    trials: Sequence[Trial],
    train: Moments,
    test: Moments,
    metric: str,
    test_df: DataFrame | None,
) -> SearchResult:
    if not trials:
        raise ConfigurationError("A search needs at least one candidate.")
    if trials[0].metrics[metric] is None:
        raise FitError(
            f"The metric {metric} cannot choose a winner, because held-out labels are constant."
        )
    best = min(
        trials,
        key=lambda trial: (loss_sign(metric) * trial.metrics[metric], trial.param_id),
    )
    model = fit(train, best.settings)
    return SearchResult(
        trials, best, model, evaluate_on_holdout([model], test, metric, test_df)[0]
    )


@dataclass(frozen=True)
class Holdout:
    """Moments of the fit, validation and test sets produced by applying ``split`` to ``rows``.

    ``rows`` and ``split`` are only required when tuning on MAE.
    """

    fit: Moments
    validation: Moments
    test: Moments
    rows: DataFrame | None = field(default=None, repr=False)
    split: Split | None = None

    @classmethod
    def of(cls, df: DataFrame, design: Design, split: Split) -> Holdout:
        summary = summarize_moments(df, design, split.label(train=split.holdout_role()))
        return cls(summary[FIT], summary[VALIDATION], summary[TEST], df, split)

    @property
    def train(self) -> Moments:
        return self.fit + self.validation

    def search(
        self, candidates: Sequence[Settings], metric: str = "rmse"
    ) -> SearchResult:
        """Select the candidate with the best validation ``metric``, breaking ties by lowest grid index."""
        fit_moments = self.fit.require_rows("training set")
        validation = self.validation.require_rows("validation set")
        validation_df = test_df = None
        if self.rows is not None and self.split is not None:
            validation_df, test_df = map(
                self.rows.where, (self.split.is_validation(), self.split.is_test())
            )
        elif metric == "mae":
            raise ConfigurationError(
                "A search by MAE needs the rows and their split, not just their moments."
            )
        trials = run_trials(fit_moments, validation, candidates, metric, validation_df)
        return _refit_best(trials, self.train, self.test, metric, test_df)


def compute_fold_scores(
    summary: MomentSummary, folds: Sequence[Hashable], candidates: Sequence[Settings]
) -> dict[Hashable, list[float]]:
    """Return every candidate's RMSE on each fold after training on the remaining folds."""
    if len(folds) < 2:
        raise EmptyDataError(
            f"Cross-validation needs at least two non-empty folds, but there are {len(folds)}."
        )
    holdout = {fold: summary[fold].require_rows(f"fold {fold}") for fold in folds}
    train = {
        fold: summary.pooled(other for other in folds if other != fold)
        for fold in folds
    }
    return {
        fold: [
            trial.rmse for trial in run_trials(train[fold], holdout[fold], candidates)
        ]
        for fold in folds
    }


def cross_validate(
    df: DataFrame,
    design: Design,
    split: Split,
    candidates: Sequence[Settings],
    metric: str = "rmse",
) -> SearchResult:
    """Select the candidate with the best unweighted mean ``metric`` across the folds of the training set.

    Each trial holds the candidate's mean metrics and its model fitted on the full training set.
    """
    fold_col = split.label(train=split.fold(), test=_TEST_FOLD)
    summary = summarize_moments(df, design, fold_col)
    folds = range(split.n_folds)
    holdout = [summary[fold].require_rows(f"fold {fold}") for fold in folds]

    def run_fold_trials(fold: int) -> list[Trial]:
        fold_train = summary.pooled(other for other in folds if other != fold)
        return run_trials(
            fold_train, holdout[fold], candidates, metric, df.filter(fold_col == fold)
        )

    def average_metrics(candidate_trials: Sequence[Trial]) -> dict[str, float | None]:
        scores = {
            name: [trial.metrics[name] for trial in candidate_trials]
            for name in candidate_trials[0].metrics
        }
        return {
            name: None if None in values else statistics.fmean(values)
            for name, values in scores.items()
        }

    train = summary.pooled(folds)
    mean_metrics = map(average_metrics, zip(*map(run_fold_trials, folds)))
    models = fit_many([(train, settings) for settings in candidates])
    trials = [
        Trial(index, *fields)
        for index, fields in enumerate(zip(candidates, models, mean_metrics))
    ]
    return _refit_best(
        trials, train, summary[_TEST_FOLD], metric, df.filter(split.is_test())
    )
