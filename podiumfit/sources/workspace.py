"""Scratch directories on shared cluster storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from podiumfit.errors import ConfigurationError
from podiumfit.sources import files

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


@cache
def _create_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="podiumfit-")


def get_shared_dir(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``. Only a local session may fall back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ConfigurationError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _create_temp_dir()


def new_unique_path(spark: SparkSession) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/podiumfit/{uuid.uuid4().hex}"


def _new_scratch_dir(spark: SparkSession) -> str:
    scratch_dir = new_unique_path(spark)
    if (scoped_dirs := _scoped_folders.get()) is not None:
        scoped_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories that this thread created inside the block."""
    scoped_dirs: list[str] = []
    token = _scoped_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scoped_dirs:
            files.delete(spark, scratch_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, giving later steps stable rows and accurate size statistics."""
    path = _new_scratch_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class IterationCheckpointer:
    """Truncates the lineage of iterative state by checkpointing to two alternating scratch directories."""

    def __init__(self, spark: SparkSession):
        self._folder = _new_scratch_dir(spark)
        self._saved = 0

    def save(self, state_df: DataFrame) -> DataFrame:
        """Checkpoint ``state_df``. It may depend on the latest checkpoint but not older ones, which are overwritten."""
        path = f"{self._folder}/{self._saved % 2}"
        state_df.write.mode("overwrite").parquet(path)
        self._saved += 1
        return state_df.sparkSession.read.schema(state_df.schema).parquet(path)
