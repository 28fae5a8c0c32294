"""Tests for exact deduplication within and across batches, and for the index's storage layout."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from linklex.llm import digest_index, documents, queries, queries_sql
from linklex.llm.digest_index import DigestIndex, digest_documents
from linklex.llm.documents import filter_by_verdicts
from linklex.scratch import materialize
from tests.llm.corpus import make_df_with_conflicting_columns, make_edge_case_rows
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    track_rows_read,
    interrupt_commit,
    collect_rows,
    run_sql,
    get_sample_data_dir,
    write_site,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a batch of rows to the index, reopening the index on each call."""

    def add_batch(rows: list[tuple]) -> Counter:
        index = DigestIndex(spark, str(tmp_path / "the index's folder"), buckets=3)
        verdicts = index.add(
            digest_documents(make_df_with_conflicting_columns(spark, rows))
        )
        return Counter(
            collect_rows(verdicts.select("doc_id", "keep_id", "group_size", "kept"))
        )

    return add_batch


def test_keeps_longest_within_batch_and_earliest_across_batches(deliver, as_if_large):
    first_batch = [
        (4, "a b"),
        (3, "ab"),
        (5, "a\tb"),
        (None, "a\nb"),
        (6, "A b"),
        (7, None),
        (8, " "),
    ]
    verdicts = [
        (4, 4, 4, True),
        (3, 4, 4, False),
        (5, 4, 4, False),
        (None, 4, 4, False),
    ]
    verdicts += [(6, 6, 1, True), (7, 8, 2, False), (8, 8, 2, True)]
    assert deliver(first_batch) == Counter(verdicts)
    assert deliver([]) == Counter()
    second_batch = [(1, " a  b "), (2, "a\xa0b"), (2, "a\xa0b")]
    assert deliver(second_batch) == Counter({(1, 4, 1, False): 1, (2, 2, 2, True): 2})
    assert deliver(first_batch) == Counter(verdicts)


def test_retrying_partial_batch_writes_no_duplicates(deliver, tmp_path):
    rows = [(i, f"text {i}") for i in range(40)]
    deliver(rows[:15])
    assert deliver(rows) == Counter((i, i, 1, True) for i in range(40))
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist() for file in tmp_path.rglob("part-*")
    ]
    assert sum(map(len, digests_per_file)) == 40 and len(digests_per_file) == 6
    assert all(digests == sorted(digests) for digests in digests_per_file)


def test_random_batches_match_dict_based_reference(deliver):
    rng, keep_ids = random.Random(3), {}
    for start_id in (200, 0, 100):
        texts = [
            "".join(rng.choices("ab \n\xa0", k=rng.randint(0, 5))) for _ in range(60)
        ]
        rows = [
            (n, text, b"".join(text.encode().split()))
            for n, text in enumerate(texts, start_id)
        ]
        for doc_id, _, key in sorted(rows, key=lambda row: (-len(row[1]), row[0])):
            keep_ids.setdefault(key, doc_id)
        group_sizes = Counter(key for *_, key in rows)
        expected = [
            (n, keep_ids[key], group_sizes[key], keep_ids[key] == n)
            for n, _, key in rows
        ]
        assert deliver([row[:2] for row in rows]) == Counter(expected)


def test_adding_batch_scans_large_index_only_once(spark, deliver):
    deliver([(i, f"text {i}") for i in range(20_000)])
    get_rows_read = track_rows_read(spark)
    verdicts = deliver([(-i, f"text {i}") for i in range(19_950, 20_050)])
    assert (
        sum(kept for *_, kept in verdicts) == 50 and 20_000 < get_rows_read() < 22_000
    )


def test_sort_merge_join_does_not_shuffle_index(spark, tmp_path, capsys):
    digests = digest_documents(
        make_df_with_conflicting_columns(spark, [(1, "a"), (2, "b")])
    )
    DigestIndex(spark, str(tmp_path), buckets=16).add(digests)
    with DigestIndex(spark, str(tmp_path)).as_table() as table:
        digests.join(spark.table(table).hint("merge"), "digest", "left_anti").explain()
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
    with pytest.raises(ValueError, match="has 16 buckets"):
        DigestIndex(spark, str(tmp_path), buckets=4)


def test_keep_new_deduplicates_edge_case_rows_and_preserves_columns(
    spark, as_if_large, tmp_path
):
    rows = make_edge_case_rows()
    deduped_df = DigestIndex(spark, str(tmp_path)).keep_new(
        make_df_with_conflicting_columns(spark, rows)
    )
    assert Counter(collect_rows(deduped_df)) == Counter(
        collect_rows(make_df_with_conflicting_columns(spark, rows[2:5] + rows[7:]))
    )


@pytest.mark.parametrize("max_broadcast_ids", [0, 1000])
def test_broadcast_and_shuffle_filters_return_each_kept_row_once(
    spark, as_if_large, monkeypatch, max_broadcast_ids
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_IDS", max_broadcast_ids)
    rng = random.Random(8)
    ids = [None, None, 0, 0, 0, *range(40)]
    texts = ["stay", "stay too", "go", None]
    rows = [(rng.choice(ids), rng.choice(texts)) for _ in range(90)]
    docs = make_df_with_conflicting_columns(spark, rows)
    verdicts = digest_documents(docs).withColumn("kept", col("n_chars") != len("go"))
    filtered_df = filter_by_verdicts(docs, verdicts)
    expected = make_df_with_conflicting_columns(
        spark, list({row for row in rows if row[1] != "go"})
    )
    assert filtered_df.columns == docs.columns and Counter(
        collect_rows(filtered_df)
    ) == Counter(collect_rows(expected))


def test_broadcast_filter_does_not_shuffle_documents(spark, as_if_large, capsys):
    docs = materialize(
        make_df_with_conflicting_columns(spark, [(1, "a"), (2, "a"), (3, "b")])
    )
    filtered_df = filter_by_verdicts(
        docs, digest_documents(docs).withColumn("kept", col("doc_id") != 2)
    )
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1
    assert sorted(collect_rows(filtered_df.select("doc_id"))) == [(1,), (3,)]


def test_compaction_preserves_verdicts_after_crash_and_rebucketing(spark, tmp_path):
    def open_index() -> DigestIndex:
        return DigestIndex(spark, str(tmp_path))

    def add_batch(ids: range, offset: int = 0) -> dict:
        rows = [(i + offset, f"text {i}") for i in ids]
        verdicts = open_index().add(
            digest_documents(make_df_with_conflicting_columns(spark, rows))
        )
        return dict(collect_rows(verdicts.select(col("doc_id") - offset, "keep_id")))

    add_batch(range(100))
    add_batch(range(100, 200))
    with pytest.raises(SimulatedCrash), interrupt_commit(1):
        open_index().compact(buckets=5)
    assert open_index().files_per_bucket() == 2 and open_index().superseded() == []
    add_batch(range(200, 300))

    open_index().compact()
    assert open_index().files_per_bucket() == 1
    open_index().compact(buckets=12)
    superseded_dirs = ["buckets-5.1", "buckets-8", "buckets-8.2"]
    assert open_index().superseded() == [
        f"{tmp_path}/{name}" for name in superseded_dirs
    ]
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.glob("*-12.3/part-*")
    ]
    assert sum(map(len, digests_per_file)) == 300 and len(digests_per_file) == 12
    assert all(digests == sorted(digests) for digests in digests_per_file)

    expected = {i: i if i < 300 else i + 1000 for i in range(320)}
    assert add_batch(range(320), 1000) == expected == add_batch(range(320), 2000)


def test_sort_merge_join_does_not_sort_compacted_index(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    def add_batch_and_count_sorts(start_id: int) -> int:
        rows = [(i, f"text {i}") for i in range(start_id, start_id + 20)]
        index.add(digest_documents(make_df_with_conflicting_columns(spark, rows)))
        plans = capsys.readouterr().out.split("== Physical Plan ==")
        (join_plan,) = (plan for plan in plans if "Bucketed: true" in plan)
        return join_plan.count("Sort [")

    monkeypatch.setattr(digest_index, "materialize", explain_and_materialize)
    index = DigestIndex(spark, str(tmp_path), buckets=2)
    index.compact()
    assert [add_batch_and_count_sorts(start_id) for start_id in (0, 20, 40)] == [
        1,
        1,
        2,
    ]
    index.compact()
    assert add_batch_and_count_sorts(60) == 1


def test_filter_above_broadcast_threshold_shuffles_each_side_once(
    spark, as_if_large, monkeypatch, capsys
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_IDS", -1)
    docs = materialize(make_df_with_conflicting_columns(spark, [(1, "a")]))
    filter_by_verdicts(
        docs, digest_documents(docs).withColumn("kept", lit(True))
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_query_matches_reference_sql(spark, as_if_large, tmp_path):
    rows = [(i, text, None) for i, (_, text) in enumerate(make_edge_case_rows() * 2)]
    rows += [(100 + n, "hot" + " " * (n % 3), None) for n in range(30)]
    for data_dir in (
        write_site(tmp_path, documents=rows),
        get_sample_data_dir("sf0.01"),
    ):
        expected = run_sql(queries_sql.EXACT_DUPLICATES, data_dir)
        assert_same_rows(queries.exact_duplicates(spark, data_dir).toArrow(), expected)
