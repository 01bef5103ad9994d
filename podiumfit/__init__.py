"""Regularised linear regression on Spark, from raw race records to tuned, tracked and monitored models.

The public API exported here can fit models on any DataFrame. Prebuilt jobs are in :mod:`podiumfit.plans`.
"""

from podiumfit.operators.splitting import Split
from podiumfit.regression.categorical import fit_categorical
from podiumfit.regression.grouped import fit_per_group
from podiumfit.regression.metrics import evaluate
from podiumfit.regression.model import LinearModel, Settings
from podiumfit.regression.moments import Design
from podiumfit.regression.training import predict_labelled, train_model
from podiumfit.regression.tuning import Holdout, cross_validate, grid
from podiumfit.sources.datasets import Dataset
from podiumfit.tracking.runs import Launch
from podiumfit.tracking.store import RunStore

__version__ = "0.1.0"

__all__ = [
    "Dataset",
    "Design",
    "Holdout",
    "Launch",
    "LinearModel",
    "RunStore",
    "Settings",
    "Split",
    "cross_validate",
    "evaluate",
    "fit_categorical",
    "fit_per_group",
    "grid",
    "predict_labelled",
    "train_model",
]
