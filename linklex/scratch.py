"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates lineage, survives executor loss and gives the optimizer an accurate size.
"""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from linklex import filesystem
from linklex.session import use_default_settings

_PROCESS_FOLDER = f"linklex-{uuid.uuid4().hex}"

# Shuffle files are not read again once a table is written, so clean them up eagerly. If left to
# the garbage collector, the files from every iteration of a loop would accumulate on disk.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_paths_in_scope: ContextVar[list[str] | None] = ContextVar(
    "paths_in_scope", default=None
)


@functools.cache
def _get_local_scratch_dir() -> str:
    """Return the fallback temp directory for local sessions. It is deleted at process exit."""
    temp_dir = tempfile.mkdtemp(prefix="linklex-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _shared_folder(spark: SparkSession) -> str:
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if base_dir:
        return base_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_scratch_dir()


def _new_scoped_path(spark: SparkSession, label: str, scope: list[str] | None) -> str:
    path = f"{_shared_folder(spark)}/{_PROCESS_FOLDER}/{label}-{uuid.uuid4().hex}"
    if scope is not None:
        scope.append(path)
    return path


def new_scratch_path(spark: SparkSession, label: str = "table") -> str:
    """Return a unique path in the shared checkpoint directory."""
    return _new_scoped_path(spark, label, _paths_in_scope.get())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    DataFrames are lazy and may depend on these tables, so write or collect them inside the block.
    """
    paths: list[str] = []
    token = _paths_in_scope.set(paths)
    try:
        yield
    finally:
        _paths_in_scope.reset(token)
        for path in paths:
            filesystem.remove(spark, path)


class Checkpoint:
    """Checkpoint for the latest state of a loop. Each save deletes the previously saved table.

    Its tables belong to the scope it was created in, so each iteration can use a nested scope.
    """

    def __init__(self) -> None:
        self._scope = _paths_in_scope.get()
        self._path: str | None = None
        self.metrics: dict[str, Any] = {}

    def save(self, rows: DataFrame, /, **metrics: Column) -> DataFrame:
        """Write ``rows`` to Parquet and return a DataFrame that reads them back.

        The aggregates in ``metrics`` are observed during the write and stored in ``self.metrics``.
        """
        spark = rows.sparkSession
        path = _new_scoped_path(spark, "table", self._scope)
        with use_default_settings(spark, _RELEASE_SHUFFLES):
            if metrics:
                observation = Observation()
                metric_cols = [metric.alias(name) for name, metric in metrics.items()]
                rows.observe(observation, *metric_cols).write.parquet(path)
                self.metrics = observation.get
            else:
                rows.write.parquet(path)
        if self._path:
            filesystem.remove(spark, self._path)
        self._path = path
        return spark.read.schema(rows.schema).parquet(path)


class CheckpointedUnion:
    """An incremental union that is checkpointed periodically to keep its query plan small.

    Compaction is tiered: every ``fan_in`` parts in a tier are written as one part of the next tier.
    Each row is therefore written once per tier, regardless of how many parts are added later.
    """

    def __init__(self, rows: DataFrame, fan_in: int = 12) -> None:
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._scope = _paths_in_scope.get()
        self._fan_in = fan_in
        self._columns = rows.columns
        self._parts = [rows]
        self._added = 1

    @property
    def rows(self) -> DataFrame:
        """The union of all rows added so far."""
        return functools.reduce(lambda acc, part: acc.union(part), self._parts)

    def add(self, rows: DataFrame) -> None:
        """Append ``rows``, selecting only the columns of the initial DataFrame."""
        self._parts.append(rows.select(*self._columns))
        self._added = parts_in_tier = self._added + 1
        while parts_in_tier % self._fan_in == 0:
            self._save_last_parts()
            parts_in_tier //= self._fan_in

    def _save_last_parts(self) -> None:
        df = self._parts.pop()
        for _ in range(self._fan_in - 1):
            df = self._parts.pop().union(df)
        path = _new_scoped_path(df.sparkSession, "table", self._scope)
        df.write.parquet(path)
        self._parts.append(df.sparkSession.read.schema(df.schema).parquet(path))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back."""
    return Checkpoint().save(rows)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count without running an extra job."""
    checkpoint = Checkpoint()
    materialized_df = checkpoint.save(rows, rows=count("*"))
    return materialized_df, checkpoint.metrics["rows"]
