"""An append-only run store: four Parquet tables, partitioned by experiment and committed atomically."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit, xxhash64
from pyspark.sql.types import StructType

from podiumfit.errors import MissingInputError
from podiumfit.operators.merging import get_new_rows
from podiumfit.operators.skew import get_shuffle_partitions
from podiumfit.regression.model import LinearModel
from podiumfit.sources import files
from podiumfit.sources.csv import read_lossless_csv, write_lossless_csv
from podiumfit.sources.datasets import Dataset
from podiumfit.sources.inline import as_struct, inline_table
from podiumfit.sources.tables import TABLE_SCHEMAS, to_ddl, read_table
from podiumfit.sources.workspace import materialize, scratch_scope
from podiumfit.tracking.comparison import build_run_comparison
from podiumfit.tracking.runs import Launch, Run, utc_now

RUNS = "tracked_runs"
PARAMS = "run_params"
METRICS = "run_metrics"
MODELS = "run_models"

_ARTIFACTS = "artifacts"
_EXPERIMENT_ID_COLUMN = "experiment_id"
_SCHEMAS = {
    table: to_ddl({**TABLE_SCHEMAS[table], _EXPERIMENT_ID_COLUMN: "bigint"})
    for table in (RUNS, PARAMS, METRICS, MODELS)
}


class RunStore:
    """Stores runs under one root directory. A run's rows, model and artifacts are committed atomically."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.dataset = Dataset(spark, root)
        self.root = self.dataset.root

    def table(self, name: str) -> DataFrame:
        """Read one of the four tables. A run imported more than once appears in its latest state."""
        return self.dataset.read(name, _SCHEMAS[name])

    def set_aside(self, name: str) -> DataFrame:
        """Return a table's pending rows: imported rows whose run is not registered yet."""
        pending_df = self.dataset.read(
            f"unregistered_{name}", to_ddl(TABLE_SCHEMAS[name])
        )
        return pending_df.join(self.table(RUNS), "run_id", "left_anti").select(
            pending_df.columns
        )

    def _of_runs(self, name: str, experiment_id: int, runs: Sequence[Run]) -> DataFrame:
        run_filter = col("run_id").isin([run.run_id for run in runs])
        return self.table(name).filter(
            (col(_EXPERIMENT_ID_COLUMN) == experiment_id) & run_filter
        )

    def record(self, launch: Launch, runs: Sequence[Run]) -> None:
        """Append the ``runs`` that are not stored yet, batched into one write per table."""
        if self.dataset.commits():
            existing_rows = (
                self._of_runs(RUNS, launch.experiment_id, runs)
                .select("run_id")
                .collect()
            )
            existing_run_ids = {row.run_id for row in existing_rows}
            runs = [run for run in runs if run.run_id not in existing_run_ids]
        if not runs:
            return
        tables = {
            name: inline_table(self.spark, rows, _SCHEMAS[name])
            for name, rows in _rows(launch, runs).items()
        }
        with self.dataset.commit() as commit:
            commit.write(tables, partition_by=[_EXPERIMENT_ID_COLUMN])
            for run in runs:
                for name, artifact in run.artifacts.items():
                    write_lossless_csv(
                        artifact, f"{commit.path(_ARTIFACTS)}/{run.run_id}/{name}"
                    )

    def record_tables(self, launch: Launch, tables: Mapping[str, DataFrame]) -> None:
        """Bulk-append DataFrames keyed by table name. Missing columns become null, and run rows are upserted."""

        def conform_to_schema(name: str, df: DataFrame) -> DataFrame:
            df = df.withColumn(_EXPERIMENT_ID_COLUMN, lit(launch.experiment_id))
            return df.to(as_struct(_SCHEMAS[name]))

        self.dataset.declare_keys([_EXPERIMENT_ID_COLUMN, "run_id"], RUNS)
        with self.dataset.commit() as commit:
            commit.write(
                {name: conform_to_schema(name, df) for name, df in tables.items()},
                partition_by=[_EXPERIMENT_ID_COLUMN],
            )

    @contextmanager
    def recording_failure(self, launch: Launch, run_name: str) -> Iterator[None]:
        """If the block raises, record the error as a failed run named ``run_name``, then re-raise."""
        try:
            yield
        except Exception as error:
            self.record(launch, [launch.failed_run(run_name, error)])
            raise

    def read_back(
        self,
        launch: Launch,
        runs: Sequence[Run],
        params: Mapping[str, str],
        metrics: Sequence[str],
    ) -> DataFrame:
        """Read ``runs`` from the store, formatted by :func:`~podiumfit.tracking.comparison.build_run_comparison`."""
        tables = (
            self._of_runs(name, launch.experiment_id, runs)
            for name in (RUNS, PARAMS, METRICS)
        )
        return build_run_comparison(*tables, params, metrics)

    def load_model(self, run_id: str, experiment_id: int | None = None) -> LinearModel:
        """Load a run's latest saved model. Pass ``experiment_id`` to enable partition pruning."""
        models_df = self.table(MODELS).filter(col("run_id") == run_id)
        if experiment_id is not None:
            models_df = models_df.filter(col(_EXPERIMENT_ID_COLUMN) == experiment_id)
        latest = models_df.orderBy(desc("saved_at"), desc("model_id")).first()
        if latest is None or latest.weights is None:
            raise MissingInputError(f"Run {run_id} has no model in {self.root}.")
        features = tuple(entry.feature for entry in latest.weights)
        return LinearModel(
            features,
            tuple(entry.coefficient for entry in latest.weights),
            latest.intercept,
        )

    def read_artifact(
        self, run_id: str, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a run's CSV artifact. All columns are strings unless a ``schema`` is given."""
        for folder in reversed(self.dataset.paths(_ARTIFACTS)):
            if files.exists(self.spark, f"{folder}/{run_id}/{name}"):
                return read_lossless_csv(
                    self.spark, f"{folder}/{run_id}/{name}", schema
                )
        raise MissingInputError(
            f"Run {run_id} has no artifact '{name}' in {self.root}."
        )

    def import_history(
        self, runs_df: DataFrame, logged_tables: Mapping[str, DataFrame]
    ) -> None:
        """Bulk-import the runs in ``runs_df`` and their ``logged_tables``, keyed by table name.

        Existing and duplicate rows are skipped, so the import is idempotent. Rows of unregistered
        runs stay pending (see :meth:`set_aside`) and are published when their run is imported.
        """
        is_first_import = not self.dataset.commits()
        experiment_lookup_df = runs_df.select("run_id", _EXPERIMENT_ID_COLUMN)
        if not is_first_import:
            self.dataset.declare_keys([_EXPERIMENT_ID_COLUMN, "run_id"], RUNS)
            existing_runs_df = self.table(RUNS).select("run_id", _EXPERIMENT_ID_COLUMN)
            experiment_lookup_df = experiment_lookup_df.union(
                existing_runs_df.join(experiment_lookup_df, "run_id", "left_anti")
            )
            logged_tables = {
                name: df.unionByName(self.set_aside(name))
                for name, df in logged_tables.items()
            }
        with scratch_scope(self.spark), self.dataset.commit() as commit:
            to_publish, unregistered = {RUNS: runs_df}, {}
            for name, df in logged_tables.items():
                joined_df = materialize(
                    df.distinct().join(experiment_lookup_df, "run_id", "left")
                )
                to_publish[name] = joined_df.filter(
                    col(_EXPERIMENT_ID_COLUMN).isNotNull()
                )
                unregistered[name] = joined_df.filter(
                    col(_EXPERIMENT_ID_COLUMN).isNull()
                ).select(df.columns)
            if not is_first_import:
                to_publish = {
                    name: materialize(get_new_rows(df, self.table(name)))
                    for name, df in to_publish.items()
                }
                unregistered = {
                    name: get_new_rows(df, self.set_aside(name))
                    for name, df in unregistered.items()
                }
            commit.write_by_key(
                {name: _repartition_by_range(df) for name, df in to_publish.items()},
                _EXPERIMENT_ID_COLUMN,
            )
            commit.write(
                {f"unregistered_{name}": df for name, df in unregistered.items()}
            )

    def experiment_sizes(self) -> DataFrame:
        """Count the stored runs, child runs, parameters and metric values per experiment."""
        counts = [
            self.table(RUNS)
            .groupBy(_EXPERIMENT_ID_COLUMN)
            .agg(
                count("*").alias("n_runs"), count("parent_run_id").alias("n_child_runs")
            ),
            self.table(PARAMS)
            .groupBy(_EXPERIMENT_ID_COLUMN)
            .agg(count("*").alias("n_params")),
            self.table(METRICS)
            .groupBy(_EXPERIMENT_ID_COLUMN)
            .agg(count("*").alias("n_metrics")),
        ]
        return reduce(
            lambda left, right: left.join(right, _EXPERIMENT_ID_COLUMN, "left"), counts
        ).fillna(0)


def read_history(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read tracking tables from a folder containing either a run store or plain tables."""
    store = RunStore(spark, folder)
    is_store = bool(store.dataset.commits())
    return [
        store.table(table) if is_store else read_table(spark, folder, table)
        for table in tables
    ]


def _repartition_by_range(df: DataFrame) -> DataFrame:
    """Range-partition evenly, so a small experiment writes one file and a skewed experiment or run writes many."""
    partition_cols = [_EXPERIMENT_ID_COLUMN, "run_id", xxhash64(*df.columns)]
    return df.repartitionByRange(get_shuffle_partitions(df), *partition_cols)


def _rows(launch: Launch, runs: Sequence[Run]) -> dict[str, list[tuple]]:
    now = utc_now()
    experiment_id = launch.experiment_id
    rows: dict[str, list[tuple]] = {table: [] for table in _SCHEMAS}
    for run in runs:
        rows[RUNS].append(
            (
                run.run_id,
                experiment_id,
                run.parent_run_id,
                run.name,
                run.status,
                launch.started_at,
                now,
            )
        )
        rows[PARAMS] += [
            (run.run_id, key, str(value), experiment_id)
            for key, value in run.params.items()
        ]
        metrics = {
            key: float(value) for key, value in run.metrics.items() if value is not None
        }
        rows[METRICS] += [
            (run.run_id, key, value, now, experiment_id)
            for key, value in metrics.items()
        ]
        if run.model is not None:
            model_id = int(run.run_id[:15], 16)
            weights = list(zip(run.model.features, run.model.weights))
            rows[MODELS].append(
                (
                    model_id,
                    run.run_id,
                    "model",
                    now,
                    run.model.intercept,
                    weights,
                    experiment_id,
                )
            )
    return {table: table_rows for table, table_rows in rows.items() if table_rows}
