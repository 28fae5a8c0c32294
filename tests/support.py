"""Test helpers for building small site datasets and comparing results with reference SQL."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from linklex import filesystem
from linklex.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
}


def get_sample_data_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2025-03-03 00:00 UTC."""
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(**offset)


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema string."""
    fields = [column.split() for column in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[dtype])
            for index, (name, dtype) in enumerate(fields)
        }
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from rows and a Spark DDL schema string."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_site(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the given tables to a data directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in order as plain tuples, with timezone-aware timestamps."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def read_part_lines(output_dir: Path) -> list[list[str]]:
    """Read the lines of each part file in a text output directory, ordered by file name."""
    part_files = sorted(output_dir.glob("part-*"))
    return [
        part_file.read_bytes().decode("utf-8-sig").split("\n")[:-1]
        for part_file in part_files
    ]


def _get_rows_read_by_stage(spark: SparkSession) -> dict[int, int]:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    jvm = spark._jvm
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .take(150)
    )
    java_stages = jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
    return {stage.stageId(): stage.inputRecords() for stage in java_stages}


def track_rows_read(spark: SparkSession) -> Callable[[], int]:
    """Return a function that reports the number of rows read from files since this call."""
    last_stage_id = max(_get_rows_read_by_stage(spark), default=-1)
    return lambda: sum(
        count
        for stage_id, count in _get_rows_read_by_stage(spark).items()
        if stage_id > last_stage_id
    )


def _iter_stages_latest_first(spark: SparkSession) -> Iterator:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
    return iter(spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages))


def track_rows_shuffled(spark: SparkSession) -> Callable[[], int]:
    """Return a function that reports the number of rows shuffled since this call."""
    last_stage_id = next(
        (stage.stageId() for stage in _iter_stages_latest_first(spark)), -1
    )

    def count_rows_shuffled() -> int:
        new_stages = itertools.takewhile(
            lambda stage: stage.stageId() > last_stage_id,
            _iter_stages_latest_first(spark),
        )
        return sum(stage.shuffleWriteRecords() for stage in new_stages)

    return count_rows_shuffled


def track_max_rows_per_task(spark: SparkSession) -> Callable[[], float]:
    """Return a function that reports the highest mean shuffle rows read per task in any later stage."""
    last_stage_id = next(
        (stage.stageId() for stage in _iter_stages_latest_first(spark)), -1
    )

    def get_max_rows_per_task() -> float:
        new_stages = itertools.takewhile(
            lambda stage: stage.stageId() > last_stage_id,
            _iter_stages_latest_first(spark),
        )
        return max(
            stage.shuffleReadRecords() / max(stage.numTasks(), 1)
            for stage in new_stages
        )

    return get_max_rows_per_task


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def interrupt_commit(number: int, within: str = "") -> Iterator[None]:
    """Crash just before commit ``number`` (1-based) to a table whose path contains ``within``."""
    create_marker = filesystem.create_marker
    commit_counter = itertools.count(1)

    def create_or_crash(spark: SparkSession, path: str) -> None:
        if within in path and next(commit_counter) == number:
            raise SimulatedCrash
        create_marker(spark, path)

    with mock.patch.object(filesystem, "create_marker", create_or_crash):
        yield


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles may differ by rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_timestamp(expected_col.type):
            expected_col = expected_col.cast(actual_col.type)
        assert actual_col.type == expected_col.type, f"type of {name}"
        if actual_col.type == pa.float64():
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-15, err_msg=name
            )
        else:
            assert (
                actual_col.to_pylist() == expected_col.to_pylist()
            ), f"values of {name}"
