"""CLI entry point: ``python -m podiumfit list``, ``run <job> <tables>`` and ``experiment <csv> <output>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from podiumfit.errors import ConfigurationError, PodiumfitError
from podiumfit.operators.splitting import Split
from podiumfit.plans import (
    cleaning,
    diagnostics,
    evaluation,
    experiments,
    features,
    fitting,
    history,
    ingestion,
    profiling,
    selection,
    streams,
    timing,
    tuning,
)
from podiumfit.regression.model import Settings
from podiumfit.regression.moments import Design
from podiumfit.regression.tuning import grid
from podiumfit.session import start_session
from podiumfit.sources.csv import export_table

Job = Callable[..., DataFrame]

_DATA_JOBS = (ingestion, cleaning, profiling, timing, features)
_MODEL_JOBS = (
    fitting,
    evaluation,
    diagnostics,
    selection,
    tuning,
    experiments,
    history,
    streams,
)


def _build_study(
    name: str, table: str, label: str, features: Sequence[str], **split_kwargs
) -> experiments.Study:
    return experiments.Study(
        name, table, Design(label, features), Split(**split_kwargs)
    )


# Parsers for option values, keyed by the parameter's type annotation. Other types are parsed as JSON.
_CONVERTERS: dict[str, Callable[[str], object]] = {
    "str": str,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "Design": lambda text: Design(**json.loads(text)),
    "Split": lambda text: Split(**json.loads(text)),
    "Settings": lambda text: Settings(**json.loads(text)),
    "Sequence[Settings]": lambda text: grid(**json.loads(text)),
    "Sequence[Study]": lambda text: [
        _build_study(**entry) for entry in json.loads(text)
    ],
}


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in :mod:`podiumfit.plans`, keyed by name."""
    return {
        name: member
        for module in (*_DATA_JOBS, *_MODEL_JOBS)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_job_options(job: Job) -> dict[str, str]:
    parameters = inspect.signature(job).parameters.values()
    return {
        p.name: p.annotation.removesuffix(" | None")
        for p in parameters
        if p.kind is p.KEYWORD_ONLY
    }


def _parse_job_arguments(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    option_types = _get_job_options(job)
    job_kwargs = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in option_types:
            raise ConfigurationError(
                f"{job.__name__} has no option '{name}'; it takes {list(option_types)}."
            )
        try:
            job_kwargs[name] = _CONVERTERS.get(option_types[name], json.loads)(
                raw_value
            )
        except (TypeError, ValueError) as error:
            raise ConfigurationError(
                f"Cannot read {name}={raw_value} as {option_types[name]}: {error}"
            ) from error
    return job_kwargs


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows of the result to print"
    )
    common.add_argument(
        "--export",
        metavar="FOLDER",
        help="also publish the result there, as CSV and Parquet",
    )

    parser = argparse.ArgumentParser(
        prog="podiumfit", description="Regression jobs for race records, on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name every job with its options")
    run = commands.add_parser("run", parents=[common], help="run one job")
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("data_dir", help="folder or URI that holds the tables")
    run.add_argument(
        "options",
        nargs="*",
        metavar="name=value",
        help="the job's options, such as output=FOLDER",
    )
    experiment = commands.add_parser(
        "experiment", parents=[common], help="go from CSV files to twelve recorded runs"
    )
    experiment.add_argument(
        "csv_path", help="delivered result files: a file, a folder or a pattern"
    )
    experiment.add_argument(
        "output", help="folder for the tables, reports and runs; reuse it to restart"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(
                f"{name} [{', '.join(_get_job_options(job))}]\n    {inspect.getdoc(job).splitlines()[0]}"
            )
        return 0

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("podiumfit").setLevel(logging.INFO)
    try:
        if args.command == "experiment":
            job, data_dir = experiments.full_experiment_from_csv, args.csv_path
            job_kwargs = {"csv_path": args.csv_path, "output": args.output}
        else:
            job, data_dir = discover_jobs()[args.job], args.data_dir
            job_kwargs = _parse_job_arguments(job, args.options)
        result_df = job(start_session(args.master), data_dir, **job_kwargs)
        (export_table(result_df, args.export) if args.export else result_df).show(
            args.show, truncate=False
        )
    except PodiumfitError as error:
        print(f"podiumfit: {error}", file=sys.stderr)
        return 1
    return 0
