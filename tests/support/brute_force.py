"""Naive in-memory reference implementations of cleaning, splitting and fitting that share no code with the library."""

import hashlib
import itertools
import re
from dataclasses import dataclass
from datetime import date
from functools import cache

import numpy as np
import pandas as pd

from tests.support.tables import read_rows

LABEL = "position_order"
FEATURES = [
    "laps",
    "fastest_lap",
    "fastest_lap_speed",
    "status_id",
    "driver_id",
    "race_id",
]
ALPHA_VALUES = [step / 10 for step in range(11)]
FULL_GRID = list(itertools.product([0.01, 0.1, 1.0, 10.0], [False, True], ALPHA_VALUES))


def to_integer(text, bits=32):
    if not isinstance(text, str):
        return text
    match = re.fullmatch(r"([+-]?)([0-9]*)(\.[0-9]*)?", text.strip(" \t\n\x0b\x0c\r"))
    if not match or not (match[2] or match[3]):
        return None
    value = int(match[1] + (match[2] or "0"))
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def to_millis(text):
    match = re.fullmatch(
        r"([0-9]{1,4}):([0-9]{2})\.([0-9]{3})", (text or "").strip(" ")
    )
    return (
        int(match[1]) * 60_000 + int(match[2]) * 1000 + int(match[3])
        if match and int(match[2]) < 60
        else None
    )


def to_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "")
            else None
        )
    except ValueError:
        return None


def uniform_hashes(keys, salt, seed=12345):
    return np.array(
        [
            int(hashlib.md5(f"{salt}:{seed}:{key}".encode()).hexdigest()[:8], 16)
            / 2**32
            for key in keys
        ]
    )


def split(df, salt="split", key="result_id"):
    train_mask = uniform_hashes(df[key], salt) < 0.9
    return df[train_mask], df[~train_mask]


def parse_valid_results(raw_rows, required_columns):
    """Return the results that have a fastest lap time and valid integers in all ``required_columns``."""
    bigint_columns = ["result_id", "race_id", "driver_id", "constructor_id"]
    rows = [
        {
            name: to_integer(row[name], 64 if name in bigint_columns else 32)
            for name in required_columns
        }
        for row in raw_rows
        if row["fastest_lap_time"] not in (None, "\\N")
    ]
    return pd.DataFrame(
        [row for row in rows if None not in row.values()], columns=required_columns
    )


@cache
def eligible(data_dir):
    return parse_valid_results(
        read_rows(data_dir, "race_results"),
        ["result_id", "constructor_id", LABEL, *FEATURES],
    )


@dataclass
class Model:
    features: list
    label: str
    intercept: float
    weights: np.ndarray

    def predict(self, df):
        return self.intercept + sum(
            df[name].to_numpy(float) * w for name, w in zip(self.features, self.weights)
        )

    def errors(self, df):
        return df[self.label].to_numpy(float) - self.predict(df)

    def rmse(self, df):
        return float(np.sqrt(np.mean(self.errors(df) ** 2))) if len(df) else None

    def metrics(self, df, *names):
        errors = self.errors(df)
        mse = np.mean(errors**2)
        values = {
            "mse": mse,
            "rmse": mse**0.5,
            "mae": np.abs(errors).mean(),
            "mean_error": errors.mean(),
        }
        return [
            float(
                values[name] if name in values else 1 - mse / df[self.label].var(ddof=0)
            )
            for name in names
        ]

    def table(self):
        return list(
            zip(
                itertools.count(),
                ["Intercept", *self.features],
                [self.intercept, *self.weights.tolist()],
            )
        )


def fit(
    df,
    reg_param=0.0,
    fit_intercept=True,
    l1_ratio=0.0,
    *,
    standardize=False,
    features=FEATURES,
    label=LABEL,
):
    """Fit an elastic net by exhaustively searching the weights' sign patterns (negative, zero or positive)."""
    data = df[[*features, label]].to_numpy(float)
    std = (data - data[0]).std(axis=0)
    centre = (
        data[0] + (data - data[0]).mean(axis=0)
        if fit_intercept
        else np.zeros(data.shape[1])
    )
    n_features = len(features)
    best_weights = np.zeros(n_features)
    min_violation = np.inf
    if std[-1] == 0 and fit_intercept:
        return Model(list(features), label, float(centre[-1]), best_weights)

    penalty_scale = std[:-1] if standardize else np.ones(n_features)
    l1 = reg_param * l1_ratio * penalty_scale
    l2 = reg_param * (1 - l1_ratio) * penalty_scale**2 / std[-1]
    ridge_rows = np.column_stack([np.diag(np.sqrt(l2)), np.zeros(n_features)])
    r_factor = np.linalg.qr(
        np.vstack([(data - centre) / np.sqrt(len(data)), ridge_rows]), mode="r"
    )
    x, y = r_factor[:, :-1], r_factor[:, -1]
    column_norms = np.linalg.norm(x, axis=0)
    for active in map(np.array, itertools.product([False, True], repeat=n_features)):
        q, r = np.linalg.qr(x[:, active])
        if (np.abs(np.diag(r)) <= 1e-12 * column_norms[active]).any():
            continue
        signs = np.array(list(itertools.product([-1.0, 1.0], repeat=active.sum()))).T
        shrinkage = np.linalg.solve(r.T, l1[active, None] * signs)
        weights = np.linalg.solve(r, (q.T @ y)[:, None] - shrinkage)
        for pattern in np.flatnonzero((weights * signs > 0).all(axis=0)):
            gradient = x.T @ (y - q @ (q.T @ y - shrinkage[:, pattern]))
            violation = np.max(
                (np.abs(gradient) - l1)[~active]
                / np.maximum(column_norms[~active], 1e-300),
                initial=0,
            )
            if violation < min_violation:
                best_weights = np.zeros(n_features)
                min_violation = violation
                best_weights[active] = weights[:, pattern]
    return Model(
        list(features),
        label,
        float(centre[-1] - centre[:-1] @ best_weights),
        best_weights,
    )


def holdout_search(train_df, grid=FULL_GRID):
    """Run a holdout grid search and return the fitted models, their validation RMSEs and the best model's index."""
    fit_df, validation_df = split(train_df, "validation")
    models = [fit(fit_df, *params) for params in grid]
    scores = [model.rmse(validation_df) for model in models]
    return models, scores, scores.index(min(scores))


def coordinate_descent(x, y, l1, l2):
    """Run plain coordinate descent on a dense matrix, for problems with too many features for exhaustive search."""
    gram = x.T @ x / len(y) + np.diag(l2)
    gradient = -x.T @ y / len(y)
    weights, max_step = np.zeros(len(gram)), np.inf
    while max_step > 1e-12:
        max_step = 0
        for j in np.flatnonzero(np.diag(gram)):
            rho = gram[j, j] * weights[j] - gradient[j]
            step = np.sign(rho) * max(abs(rho) - l1[j], 0) / gram[j, j] - weights[j]
            weights[j] += step
            gradient += step * gram[j]
            max_step = max(max_step, abs(step))
    return weights
