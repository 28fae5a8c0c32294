"""Shared fixtures."""

from __future__ import annotations

import pytest

from linklex import scratch_scope
from linklex.operators.skew import ROWS_PER_SHARD_SETTING
from linklex.session import get_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    """Create a Spark session in a non-UTC time zone, which must not affect any result."""
    spark_session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            # Small test tables do not need large memory pages or checksum sidecar files.
            "spark.buffer.pageSize": "2m",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark_session.sparkContext.setLogLevel("ERROR")
    return spark_session


@pytest.fixture
def spark(session):
    """Yield the shared session and remove the test's scratch tables on teardown."""
    with scratch_scope(session):
        yield session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_conf(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-data code paths on small inputs: hot keys, shuffle joins, multiple partitions."""
    configure(ROWS_PER_SHARD_SETTING, "3")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "4")
