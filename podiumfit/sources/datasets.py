"""Output datasets with atomic commits that never delete data.

Every write is staged first, then committed by creating the marker ``<root>/_commits/<name>``. Its directories then
move to ``<root>/<table>/commit=<name>``, and any that it supersedes are archived in ``<root>/_superseded``.
External readers of ``<root>/<table>`` therefore see only current files, and an uncommitted write leaves it unchanged.
:class:`Dataset` resolves paths from the markers, so it reads correctly even if a job was interrupted between moves.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from posixpath import dirname

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from podiumfit.errors import ConfigurationError, MissingInputError
from podiumfit.operators.merging import get_latest_rows
from podiumfit.sources import files
from podiumfit.sources.inline import as_struct, inline_table
from podiumfit.sources.partitions import batched_listing, write_partitioned
from podiumfit.sources.workspace import new_unique_path

MAIN_TABLE = "data"


@dataclass(frozen=True)
class Commit:
    """An atomic change to the tables of a dataset."""

    root: str
    name: str

    @property
    def number(self) -> int:
        return int(self.name.split("-")[0])

    @property
    def folder(self) -> str:
        return f"commit={self.name}"

    def supersedes(self, earlier: Commit) -> bool:
        """Return whether this commit replaces ``earlier`` rather than appending to it."""
        mode = self.name.split("-")[1]
        return mode != "append" and earlier.number >= int(
            mode.removeprefix("replace") or 0
        )

    def path(self, table: str = MAIN_TABLE) -> str:
        """Return the table's staging path, used while the commit is open."""
        return f"{self.root}/_staged/{table}/{self.folder}"

    def published_path(self, table: str = MAIN_TABLE) -> str:
        return f"{self.root}/{table}/{self.folder}"

    def write(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> None:
        """Write the tables as Parquet in concurrent Spark jobs, coalescing local DataFrames to one partition."""

        def write_table(table: str) -> None:
            df = tables[table].coalesce(1) if tables[table].isLocal() else tables[table]
            df.write.partitionBy(list(partition_by)).parquet(self.path(table))

        _write_tables(tables, write_table)

    def write_by_key(self, tables: Mapping[str, DataFrame], key: str) -> None:
        """Like :meth:`write`, for high-cardinality keys; see :func:`~podiumfit.sources.partitions.write_partitioned`."""
        _write_tables(
            tables,
            lambda table: write_partitioned(tables[table], self.path(table), key),
        )


def _write_tables(
    tables: Mapping[str, DataFrame], write_fn: Callable[[str], None]
) -> None:
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(df.sparkSession)(write_fn), table)
            for table, df in tables.items()
        ]
    for future in futures:
        future.result()


class Dataset:
    """Tables under one directory that are committed together. ``root`` defaults to a new path on shared storage.

    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_unique_path(spark)).rstrip("/")

    def _names(self, subdir: str) -> list[str]:
        return files.list_names(self.spark, f"{self.root}/{subdir}")

    def _history(self) -> tuple[list[Commit], list[Commit]]:
        """Return the active commits and the superseded commits."""
        active, superseded = [], []
        for commit in (Commit(self.root, name) for name in self._names("_commits")):
            while active and commit.supersedes(active[-1]):
                superseded.append(active.pop())
            active.append(commit)
        return active, superseded

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first."""
        return self._history()[0]

    def latest_number(self) -> int:
        """Return the latest commit number, or -1 if there are no commits."""
        return max((commit.number for commit in self.commits()), default=-1)

    @contextmanager
    def commit(
        self, *, replace: bool = False, since: int = 0, number: int | None = None
    ) -> Iterator[Commit]:
        """Open a commit and publish it if the block exits without an error.

        With ``replace``, it supersedes the commits numbered ``since`` and later. It must then rewrite every table,
        so that a misconfigured path cannot supersede another job's output.
        """
        latest = self.latest_number()
        number = latest + 1 if number is None else number
        mode = f"replace{since or ''}" if replace else "append"
        commit = Commit(self.root, f"{number:010d}-{mode}-{uuid.uuid4().hex[:12]}")
        yield commit
        if replace and latest >= 0:
            for table in files.list_names(self.spark, self.root):
                if (
                    not table.startswith("_")
                    and not files.exists(self.spark, commit.path(table))
                    and self.paths(table)
                ):
                    raise ConfigurationError(
                        f"{self.root} holds the table '{table}' of another job."
                    )
        files.create_marker(self.spark, f"{self.root}/_commits/{commit.name}")
        self._move_into_place()

    def _move_into_place(self) -> None:
        """Publish or archive only directories that have a commit marker, including any left by an interrupted job."""
        active, superseded = self._history()
        for table in self._names("_staged"):
            published, staged = set(self._names(table)), set(
                self._names(f"_staged/{table}")
            )
            for old in (commit for commit in superseded if commit.folder in published):
                files.move(
                    self.spark,
                    old.published_path(table),
                    f"{self.root}/_superseded/{table}/{old.folder}",
                )
            for new in (commit for commit in active if commit.folder in staged):
                files.move(self.spark, new.path(table), new.published_path(table))

    def paths(self, table: str = MAIN_TABLE) -> list[str]:
        """Return the directories containing the table's current files."""
        commits = self.commits()
        staged = set(self._names(f"_staged/{table}"))
        published = set(self._names(table))
        table_commits = (
            commit
            for commit in commits
            if commit.folder in staged or commit.folder in published
        )
        return [
            c.published_path(table) if c.folder in published else c.path(table)
            for c in table_commits
        ]

    def declare_keys(self, keys: Sequence[str], table: str = MAIN_TABLE) -> None:
        """Record the table's upsert keys, so that reads return the most recently committed row for each key."""
        if not self._keys(table):
            files.create_marker(
                self.spark, f"{self.root}/_keys/{table}/{','.join(keys)}"
            )

    def _keys(self, table: str) -> list[str]:
        return [
            key for name in self._names(f"_keys/{table}") for key in name.split(",")
        ]

    def pin(self, dependency: str, value: str) -> None:
        """Pin an upstream ``dependency`` to ``value``, raising an error if it is already pinned to another value."""
        pin_dir = f"_pinned/{dependency.replace(' ', '_')}"
        if not (pinned := self._names(pin_dir)):
            files.create_marker(self.spark, f"{self.root}/{pin_dir}/{value}")
        elif pinned != [value]:
            raise ConfigurationError(
                f"{self.root} follows a different {dependency} ({pinned[0]}); choose a new output."
            )

    def read(
        self, table: str = MAIN_TABLE, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the current snapshot of a table.

        If the table was never written, return an empty DataFrame when ``schema`` is given and raise otherwise.
        """
        paths = self.paths(table)
        if not paths:
            if schema is None:
                raise MissingInputError(
                    f"No table '{table}' has been committed under {self.root}."
                )
            return inline_table(self.spark, [], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        with batched_listing(self.spark):
            dfs = [
                reader.option("basePath", parent).parquet(*dirs)
                for parent, dirs in groupby(paths, dirname)
            ]
        df = reduce(DataFrame.unionByName, dfs)
        if len(paths) > 1 and (keys := self._keys(table)):
            df = get_latest_rows(df, keys, ["commit"])
        return (
            df.drop("commit") if schema is None else df.select(as_struct(schema).names)
        )

    def read_latest(
        self, table: str = MAIN_TABLE, *, schema: StructType | str
    ) -> DataFrame:
        """Read only the latest commit that wrote to the table."""
        return self.spark.read.schema(schema).parquet(self.paths(table)[-1])


def publish(df: DataFrame, path: str | None = None) -> DataFrame:
    """Replace the contents of the dataset at ``path`` with ``df`` and read it back."""
    with Dataset(df.sparkSession, path).commit(replace=True) as commit:
        df.write.parquet(commit.path())
    return df.sparkSession.read.schema(df.schema).parquet(commit.published_path())
