"""Tests for scratch tables, keyed tables, and reports that persist their output."""

from __future__ import annotations

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from linklex import explode_links, parse_adjacency, read_lines
from linklex.plans import crawl, dump, edits, history, samples, words
from linklex.scratch import Checkpoint, materialize, new_scratch_path, scratch_scope
from linklex.session import use_default_settings
from linklex.sources.tables import SCHEMAS
from linklex.stores.keyed_table import KeyedTable, RunningTotals
from linklex.stores.pages import PageStore
from tests.awkward_site import make_edge_case_tables
from tests.support import (
    SimulatedCrash,
    at,
    make_df,
    interrupt_commit,
    read_part_lines,
    collect_rows,
    write_site,
)

SCHEMA = "key string, value bigint"


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    return write_site(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


def _get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_checkpoint_keeps_only_latest_state_and_scope_deletes_only_its_own_tables(
    spark,
):
    initial_state = materialize(spark.range(3))
    with scratch_scope(spark):
        state, checkpoint, table_dirs = initial_state, Checkpoint(), []
        for _ in range(3):
            state = checkpoint.save(
                state.withColumn("id", col("id") * 2), total=F.sum("id")
            )
            table_dirs.append(_get_table_dir(state))
        assert checkpoint.metrics == {"total": 24}
        assert [table_dir.exists() for table_dir in table_dirs] == [False, False, True]
    assert not table_dirs[-1].exists() and _get_table_dir(initial_state).exists()


def test_scratch_path_requires_checkpoint_dir_on_a_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf = {}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark)
    mock_spark.conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert new_scratch_path(mock_spark).startswith("hdfs:///shared/linklex-")


def test_default_settings_respect_user_config_and_are_unset_on_exit(spark, configure):
    configure("example.chosen", "by the user")
    with use_default_settings(spark, {"example.chosen": "no", "example.open": "yes"}):
        assert spark.conf.get("example.chosen") == "by the user"
        assert spark.conf.get("example.open") == "yes"
    assert spark.conf.get("example.open", None) is None


@pytest.mark.parametrize("compact_after", [1, 2, 16])
def test_merge_upserts_and_deletes_all_rows_for_a_key(spark, tmp_path, compact_after):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after)
    batches = {
        "first": [("a", 1), ("a", 2), ("b", 3), ("c", 4), ("gone", -1)],
        "with/odd.name": [("a", 5), ("b", -1), ("d", None)],
        "third": [("b", 6), ("c", -1)],
    }
    for name, rows in [*batches.items(), ("first", [("a", 99)])]:
        table.merge(name, make_df(spark, rows, SCHEMA), delete=col("value") < 0)

    reopened = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert reopened.batches == list(batches)
    assert sorted(collect_rows(reopened.read())) == [("a", 5), ("b", 6), ("d", None)]
    assert collect_rows(
        reopened.read(make_df(spark, [("b",), ("c",)], "key string"))
    ) == [("b", 6)]
    assert sorted(collect_rows(reopened.as_of("first"))) == batches["first"][:4]
    assert [collect_rows(df) for df in reopened.changes("third")] == [
        [("c", 4)],
        [("b", 6)],
    ]


def test_lookup_pushes_down_filter_on_clustering_column(spark, tmp_path, capsys):
    schema = "day bigint, key string"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["day", "key"], compact_after=2, cluster="day"
    )
    for day in range(4):
        table.merge(f"day {day}", make_df(spark, [(day, "a"), (day, "b")], schema))
    matched_df = table.read(matching=make_df(spark, [(3, "a"), (2, "b")], schema))
    assert sorted(collect_rows(matched_df)) == [(2, "b"), (3, "a")]
    assert table.read(matching=make_df(spark, [], schema)).isEmpty()
    matched_df.explain("formatted")
    assert "GreaterThanOrEqual(day,2)" in capsys.readouterr().out


def test_small_batches_are_compacted_and_expired_without_rewriting_a_large_table(
    spark, tmp_path
):
    def open_table() -> RunningTotals:
        aggregations = {"value": F.sum("value")}
        is_zero = col("value") == 0
        return RunningTotals(
            spark,
            str(tmp_path),
            SCHEMA,
            ["key"],
            aggregations,
            is_zero,
            compact_after=2,
        )

    earlier_run = open_table()
    earlier_run.add(
        "large", spark.range(50_000).selectExpr("string(id) as key", "3 as value")
    )
    earlier_run.add("first", make_df(spark, [("0", -3)], SCHEMA))
    table = open_table()
    for i in range(4):
        table.add(f"small {i}", make_df(spark, [("1", 1), ("new", 2)], SCHEMA))
    table.expire(keep=0)

    data_dirs = sorted((tmp_path / "data").iterdir())
    assert [pq.read_table(data_dir).num_rows > 10 for data_dir in data_dirs[:2]] == [
        True,
        False,
    ]
    assert len(data_dirs) <= 4 and table.superseded(keep=0)[0] == str(data_dirs[1])
    totals = dict(collect_rows(open_table().read()))
    assert (len(totals), "0" in totals, totals["1"], totals["new"]) == (
        50_000,
        False,
        7,
        8,
    )


def test_partial_compaction_preserves_tombstones(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    table.merge(
        "large", spark.range(50_000).selectExpr("string(id) as key", "id as value")
    )
    for key in "123":
        table.merge(key, make_df(spark, [(key, -1)], SCHEMA), delete=col("value") < 0)
    assert table.superseded(keep=0) and table.read().count() == 49_997


def test_uncommitted_batch_is_invisible_and_can_be_retried(spark, tmp_path):
    def add_batch(batch: str, value: int) -> list[tuple]:
        table = RunningTotals(
            spark, str(tmp_path), SCHEMA, ["key"], {"value": F.sum("value")}
        )
        table.add(batch, make_df(spark, [("a", value)], SCHEMA))
        return collect_rows(table.read())

    add_batch("one", 1)
    with interrupt_commit(1), pytest.raises(SimulatedCrash):
        add_batch("two", 10)
    assert add_batch("one", 1) == [("a", 1)]
    assert add_batch("two", 10) == add_batch("two", 10) == [("a", 11)]


@pytest.mark.parametrize(
    "report",
    [edits.apply_page_updates, edits.refresh_in_degree, history.merge_saved_counts],
)
def test_incremental_reports_resume_after_crash_and_are_idempotent(
    spark, site, tmp_path, report
):
    expected = sorted(collect_rows(report(spark, site)))
    with interrupt_commit(3), pytest.raises(SimulatedCrash):
        report(spark, site, str(tmp_path))
    for _ in range(2):
        assert sorted(collect_rows(report(spark, site, str(tmp_path)))) == expected
    rejected = pq.read_table(tmp_path / "rejected")["line"].to_pylist()
    assert rejected and all(line.strip() for line in rejected)


@pytest.mark.parametrize("report", [edits.apply_page_updates, edits.refresh_in_degree])
def test_changed_dump_is_rejected_before_any_write(spark, tmp_path, report):
    def run_report(name: str, *lines: str) -> list[tuple]:
        updates = [(1, 3, [2], False, at())]
        site = write_site(
            tmp_path / name, link_lines=list(enumerate(lines)), page_updates=updates
        )
        return sorted(collect_rows(report(spark, site, str(tmp_path / "out"))))

    baseline = run_report("first", "1: 2 4", "3: 1", "broken")
    assert run_report("reordered", "3:  1", "broken", "1: 4 2") == baseline
    paths_before = sorted((tmp_path / "out").rglob("*"))
    for i, lines in enumerate([("1: 2 4 3", "3: 1"), ("1: 2 4", "3: 1", "3: 1"), ()]):
        with pytest.raises(ValueError, match="another dump"):
            run_report(f"changed {i}", *lines)
    assert sorted((tmp_path / "out").rglob("*")) == paths_before


def test_page_store_keeps_hot_source_spread_across_partitions(
    spark, as_if_large, configure, tmp_path
):
    def max_partition_size(df) -> int:
        return max(
            size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())
        )

    configure("spark.sql.files.maxRecordsPerFile", "25")
    configure("spark.sql.files.maxPartitionBytes", "100000")
    lines = [(src, [dst]) for src in (1, 2) for dst in range(100)] + [
        (3, [1]),
        (4, [1]),
    ]
    store = PageStore(spark, str(tmp_path))
    store.load(make_df(spark, lines, "src bigint, dsts array<bigint>"))
    updates = [(7, 1, [9], False, at()), (8, 3, None, True, at())]
    store.apply("edits", make_df(spark, updates, SCHEMAS["page_updates"]))

    current_df, (replaced_df, _) = store.read(), store.table.changes("edits")
    assert sorted(collect_rows(current_df.drop("update_id"))) == [
        (1, [9]),
        *lines[100:200],
        (4, [1]),
    ]
    assert sorted(collect_rows(replaced_df.select("src", "dsts"))) == [
        *lines[:100],
        (3, [1]),
    ]
    assert (
        max_partition_size(current_df) <= 25 and max_partition_size(replaced_df) <= 25
    )


def test_replaying_updates_in_different_batches_is_idempotent(spark, site, tmp_path):
    baseline = sorted(
        collect_rows(edits.refresh_in_degree(spark, site, str(tmp_path), batches=1))
    )
    assert (
        sorted(
            collect_rows(edits.refresh_in_degree(spark, site, str(tmp_path), batches=2))
        )
        == baseline
    )


@pytest.mark.parametrize(
    ("report", "line"),
    [
        (words.frequency_dictionary, "{word}\t{cnt}"),
        (samples.sampled_top_words, "{word}"),
    ],
)
def test_part_files_are_globally_sorted_by_pos(
    spark, as_if_large, site, tmp_path, report, line
):
    result = report(spark, site, str(tmp_path)).orderBy("pos").collect()
    assert sum(read_part_lines(tmp_path), []) == [
        line.format(**row.asDict()) for row in result
    ]


def test_adjacency_lines_round_trip(spark, site, tmp_path):
    crawl.write_adjacency_lines(spark, site, str(tmp_path))
    links = [
        (src, dst)
        for src, dst, _ in make_edge_case_tables()["crawl_links"]
        if dst is not None
    ]
    reloaded_df = explode_links(parse_adjacency(read_lines(spark, str(tmp_path))))
    assert sorted(collect_rows(reloaded_df)) == sorted(links)


def test_validation_writes_each_line_to_adjacency_or_rejected(spark, tmp_path):
    site = write_site(
        tmp_path / "site", link_lines=[(1, " 05 : +3: x"), (2, None), (3, "5")]
    )
    dump.parse_adjacency(spark, site, str(tmp_path / "out"))
    assert collect_rows(pq.read_table(tmp_path / "out/adjacency")) == [(1, 5, [3])]
    rejected = collect_rows(pq.read_table(tmp_path / "out/rejected"))
    assert rejected == [(2, None, "blank"), (3, "5", "no_colon")]
