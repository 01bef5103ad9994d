"""Feature selection. Every feature subset is fitted from the same moments, with no extra pass over the data."""

from __future__ import annotations

import numpy as np

from podiumfit.regression.model import LinearModel, Settings, fit_many
from podiumfit.regression.moments import Moments


def regularization_path(
    train: Moments, n_steps: int, ratio: float
) -> list[tuple[float, LinearModel]]:
    """Return standardised lasso (penalty, model) pairs, starting just below the penalty that zeroes all weights.

    Each step multiplies the penalty by ``ratio``.
    """
    feature_std = train.require_rows("training set").std[:-1]
    max_penalty = np.max(
        np.abs(train.cov[:-1, -1])[feature_std > 0] / feature_std[feature_std > 0],
        initial=0.0,
    )
    penalties = [float(max_penalty * ratio**step) for step in range(1, n_steps + 1)]
    models = fit_many(
        [(train, Settings(penalty, 1.0, standardization=True)) for penalty in penalties]
    )
    return list(zip(penalties, models))


def forward_selection(
    train: Moments, validation: Moments, settings: Settings
) -> list[tuple[str, float]]:
    """Greedily add features by lowest validation RMSE, and return them all in order with the RMSE after each."""
    train.require_rows("training set")
    validation.require_rows("validation set")
    selected: dict[str, float] = {}
    while candidates := [
        name for name in train.design.features if name not in selected
    ]:
        models = fit_many(
            [(train.select([*selected, name]), settings) for name in candidates]
        )
        scores = {
            name: model.rmse(validation) for name, model in zip(candidates, models)
        }
        best_feature = min(scores, key=scores.get)
        selected[best_feature] = scores[best_feature]
    return list(selected.items())


def fit_drop_column_models(
    train: Moments, settings: Settings
) -> dict[str, LinearModel]:
    """Fit one model per feature, with that feature excluded."""
    features = train.design.features
    reduced_moments = [
        train.select([other for other in features if other != name])
        for name in features
    ]
    return dict(
        zip(features, fit_many([(moments, settings) for moments in reduced_moments]))
    )


def fit_single_feature_models(
    train: Moments, settings: Settings
) -> dict[str, LinearModel]:
    """Fit one model per feature, using only that feature."""
    features = train.design.features
    return dict(
        zip(features, fit_many([(train.select([name]), settings) for name in features]))
    )
