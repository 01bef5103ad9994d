"""Run records to be written to a tracking store."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from podiumfit.regression.model import LinearModel
from podiumfit.regression.tuning import SearchResult, Trial

DEFAULT_EXPERIMENT = 1

RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"

# Parameter key for a failed run's error message.
ERROR_KEY = "error"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """The data logged by one run. Metrics that are None are skipped; artifacts are written as CSV files."""

    run_id: str
    name: str
    params: Mapping[str, object] = field(default_factory=dict)
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    model: LinearModel | None = None
    parent_run_id: str | None = None
    artifacts: Mapping[str, DataFrame] = field(default_factory=dict)
    status: str = FINISHED


@dataclass(frozen=True)
class Launch:
    """A single job execution, used to derive deterministic run ids.

    Restarting with the same ``launch_id`` produces the same ids, so a store inserts only the missing runs.
    If it is omitted, a new one is generated and the runs are stored alongside those of earlier launches.
    """

    experiment_id: int = DEFAULT_EXPERIMENT
    launch_id: str | None = None
    started_at: datetime = field(default_factory=utc_now)

    def __post_init__(self) -> None:
        if self.launch_id is None:
            object.__setattr__(self, "launch_id", uuid.uuid4().hex)

    def run(self, name: str, **run_fields) -> Run:
        """Create a run whose id derives from its ``name``, parameters and parent, which must be jointly unique."""
        run = Run("", name, **run_fields)
        hash_input = repr(
            (
                self.experiment_id,
                self.launch_id,
                run.parent_run_id,
                name,
                sorted(run.params.items()),
            )
        )
        return replace(run, run_id=hashlib.sha256(hash_input.encode()).hexdigest()[:32])

    def failed_run(self, name: str, error: Exception) -> Run:
        """Create a failed run that records ``error``. Repeated failures with the same ``name`` get the same id."""
        error_message = f"{type(error).__name__}: {error}".splitlines()[0]
        return replace(
            self.run(name, params={ERROR_KEY: ""}),
            params={ERROR_KEY: error_message},
            status=FAILED,
        )

    def sweep_runs(self, trials: Sequence[Trial], **shared_params) -> list[Run]:
        """Create one top-level run per trial, numbered from 1 in the ``runNo`` parameter."""
        return [
            self.run(
                f"sweep-{run_no}",
                params={
                    **trial.settings.param_texts(),
                    "runNo": run_no,
                    **shared_params,
                },
                metrics=trial.metrics,
                model=trial.model,
            )
            for run_no, trial in enumerate(trials, start=1)
        ]

    def search_run(self, search: SearchResult, name: str, **extra_params) -> Run:
        """Create a search's top-level run with the best hyperparameters, the refitted model and its metrics.

        Test metrics are logged both without a prefix, for ranking runs, and with the ``test_`` prefix.
        """
        metrics_by_prefix = {
            "": search.test_metrics,
            "test_": search.test_metrics,
            "validation_": search.best.metrics,
        }
        return self.run(
            name,
            params={
                **search.best.settings.param_texts(),
                "paramId": search.best.param_id,
                **extra_params,
            },
            metrics={
                prefix + key: value
                for prefix, values in metrics_by_prefix.items()
                for key, value in values.items()
            },
            model=search.model,
        )

    def trial_run(self, trial: Trial, parent: Run, **extra_metrics) -> Run:
        """Create a trial's child run with its hyperparameters, model and validation metrics."""
        return self.run(
            f"{parent.name}-trial-{trial.param_id}",
            params={**trial.settings.param_texts(), "paramId": trial.param_id},
            metrics={**trial.metrics, **extra_metrics},
            model=trial.model,
            parent_run_id=parent.run_id,
        )

    def search_with_trials(
        self, search: SearchResult, name: str, **extra_params
    ) -> list[Run]:
        """Return a search's parent run, followed by a child run for each trial."""
        parent = self.search_run(search, name, **extra_params)
        return [parent, *(self.trial_run(trial, parent) for trial in search.trials)]
