"""Tests for the scale-optimized operators against naive reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lit, spark_partition_id
from linklex.operators import partners, tokens
from linklex.operators.counts import count_statistics
from linklex.operators.intervals import count_events_in_window, merge_intervals
from linklex.operators.links import league_links, format_target_lists
from linklex.operators.partners import find_top_cooccurrences
from linklex.operators.ranking import rank_by_count
from linklex.operators.skew import (
    SHARD_COLUMN,
    assign_shards,
    find_hot_keys,
    join_lookup,
    join_skewed,
)
from linklex.scratch import CheckpointedUnion, materialize
from tests.support import at, track_rows_read, make_df, collect_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skewed_join_matches_plain_join(spark, as_if_large, how):
    keys = [1] * 40 + [2, 3, 3] + [4] * 9 + [None] * 9
    df = make_df(spark, list(enumerate(keys)), "serial bigint, key bigint")
    lookup_df = make_df(
        spark, [(1, "a"), (1, "b"), (3, "c"), (None, "d")], "key bigint, name string"
    )
    joined_df = join_skewed(df, lookup_df, ["key"], how)
    assert Counter(collect_rows(joined_df)) == Counter(
        collect_rows(df.join(lookup_df, "key", how))
    )


def test_hot_key_is_sharded_evenly(spark):
    df = spark.range(30_000).selectExpr("id", "if(id < 10000, 0, id) as key")
    hot_keys = find_hot_keys(df, ["key"], rows_per_shard=500)
    assert collect_rows(hot_keys) == [(0, 20)]
    shard_sizes = (
        assign_shards(df, hot_keys, ["key"]).groupBy("key", SHARD_COLUMN).count()
    )
    assert shard_sizes.agg(F.max("count")).first()[0] < 600


def test_ranks_leave_a_gap_after_ties(spark, as_if_large):
    counts = make_df(
        spark, list(enumerate([1] * 8 + [2, 2, 3])), "page_id bigint, cnt bigint"
    )
    assert [rank for *_, rank in sorted(collect_rows(rank_by_count(counts)))] == [
        0
    ] * 8 + [8, 8, 10]


@pytest.mark.parametrize(
    "counts",
    [
        [1000, 1061, 1072, 1650, 1911],
        [1, 100_001],
        [0, 2**63 - 1],
        [0, 0, 2**62 + 5],
        [7],
    ],
)
def test_statistics_are_exact_for_any_counts(spark, counts):
    mean = sum(counts) // len(counts)
    variance = sum((count - mean) ** 2 for count in counts) // len(counts)
    statistics = count_statistics(
        make_df(spark, [(count,) for count in counts], "cnt bigint")
    )
    values = [value for _, value in collect_rows(statistics)]
    assert values == [mean, sum(counts), min(counts), max(counts), variance]


@pytest.mark.parametrize(
    ("max_narrow", "max_profile", "sign"),
    [(1000, 32, 1), (1, 1000, -1), (4, 3, 1), (8, 2, -1)],
)
def test_top_cooccurrences_are_exact_for_any_split_thresholds(
    spark, max_narrow, max_profile, sign
):
    rng = random.Random(max_narrow)
    sizes = [300, 280, 40, 25, 12, 12, 1] + [rng.randint(2, 7) for _ in range(80)]
    groups = [rng.sample(range(max(size + 20, 50)), size) for size in sizes]
    groups += groups[1::3]
    cooccurrences = defaultdict(Counter)
    for members in groups:
        for item, partner in permutations(members, 2):
            cooccurrences[item][partner] += 1
    expected = [
        (item, partner, scores[partner], pos)
        for item, scores in cooccurrences.items()
        for pos, partner in enumerate(
            sorted(scores, key=lambda p: (-scores[p], sign * p))[:3], 1
        )
        if scores[partner] >= 2
    ]

    rows = [(group, item) for group, members in enumerate(groups) for item in members]
    memberships = make_df(spark, rows, "group bigint, item bigint")
    result = find_top_cooccurrences(
        memberships, 3, 2, asc if sign > 0 else desc, max_narrow, max_profile
    )
    assert sorted(collect_rows(result)) == sorted(expected)


@pytest.mark.parametrize("items", [500, 1000])
def test_pruning_overlapping_wide_groups_preserves_exact_results(
    spark, monkeypatch, items
):
    is_member = np.random.default_rng(items).random((items, 24)) < 0.5
    cooccurrences = is_member.astype(int) @ is_member.T - 99 * np.eye(items, dtype=int)
    top_partners = np.argsort(-cooccurrences, axis=1, kind="stable")[:, :2]
    expected = [
        (i, p, cooccurrences[i, p], n + 1)
        for i in range(items)
        for n, p in enumerate(top_partners[i])
    ]

    pair_counts = []
    original_fn = partners._pairs_above_bars

    def record_pair_count(*tables):
        pairs = original_fn(*tables)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(partners, "_pairs_above_bars", record_pair_count)
    memberships = make_df(
        spark, np.argwhere(is_member.T).tolist(), "group bigint, item bigint"
    )
    assert sorted(
        collect_rows(find_top_cooccurrences(memberships, 2, 2, asc))
    ) == sorted(expected)
    assert 0 < sum(pair_counts) < (is_member.sum(axis=0) ** 2).sum() / 7


def test_large_and_duplicate_groups_avoid_pair_explosion(spark):
    size = 50_000
    duplicate_groups = spark.range(size * 40).selectExpr(
        f"id div {size} as group", f"id % {size} as item"
    )
    larger_group = spark.range(size + 1).selectExpr("-1 as group", "id as item")
    result = (
        find_top_cooccurrences(duplicate_groups.union(larger_group), 2, 2, asc)
        .groupBy("partner", "shared")
        .count()
    )
    assert sorted(collect_rows(result)) == [
        (0, 41, size - 1),
        (1, 41, size - 1),
        (2, 41, 2),
    ]


def test_long_target_list_is_concatenated_in_sorted_order(spark, as_if_large):
    targets = random.Random(2).choices(range(-200_000, 200_000, 9_001), k=150)
    edges = [(1, dst) for dst in [*targets, None]] + [(2, None)] * 9 + [(3, 10), (3, 9)]
    target_lists = dict(
        collect_rows(
            format_target_lists(make_df(spark, edges, "src bigint, dst bigint"))
        )
    )
    assert target_lists == {1: " ".join(map(str, sorted(targets))), 2: "", 3: "9 10"}


def test_word_arrays_are_independent_of_stop_word_table_size(spark):
    docs = make_df(
        spark, [(1, "b The_a b"), (2, "the"), (3, None)], "id bigint, text string"
    )
    for num_fillers in (0, tokens.MAX_INLINE_STOP_WORDS):
        stop_words = [("the",), (None,), *((f"filler{i}",) for i in range(num_fillers))]
        word_arrays = tokens.build_word_arrays(
            docs, "id", make_df(spark, stop_words, "word string")
        )
        assert collect_rows(word_arrays) == [(1, ["b", "a", "b"])]


def test_intervals_merge_when_nested_or_exactly_max_gap_apart(spark):
    minute_ranges = [(0, 200), (40, 45), (230, 230), (260.001, 261)]
    intervals = make_df(
        spark,
        [(1, at(minutes=start), at(minutes=end), 1) for start, end in minute_ranges],
        "page_id bigint, first_seen timestamp, last_seen timestamp, cnt bigint",
    )
    assert sorted(collect_rows(merge_intervals(intervals, timedelta(minutes=30)))) == [
        (1, at(), at(minutes=230), 3),
        (1, at(minutes=260.001), at(minutes=261), 1),
    ]


def test_window_includes_start_and_excludes_end(spark, as_if_large):
    window_starts = [
        (1, 7, at(hours=1)),
        (2, 7, at(hours=2)),
        (3, 7, at(hours=30)),
        (4, 6, at()),
    ]
    events = [
        (7, at(), 1),
        (7, at(hours=1), 2),
        (7, at(hours=25), 4),
        (8, at(hours=31), 8),
    ]
    result = count_events_in_window(
        make_df(
            spark, window_starts, "line_no bigint, page_id bigint, seen_at timestamp"
        ),
        make_df(spark, events, "page_id bigint, seen_at timestamp, cnt bigint"),
        timedelta(days=1),
    )
    expected = [(2, at(hours=1)), (4, at(hours=25)), (0, None), (0, None)]
    assert [row[3:] for row in sorted(collect_rows(result))] == expected


@pytest.mark.parametrize("how", ["left_semi", "left_anti", "left"])
def test_large_lookup_join_matches_plain_join(spark, as_if_large, how):
    keys = [1] * 40 + [2, 3, 3] + [4] * 9 + [None] * 9
    df = make_df(spark, [("same", key) for key in keys], "text string, key bigint")
    lookup_rows = [(1, "a"), (1, "a"), (3, "c"), (3, "c"), (5, "e"), (None, "d")]
    lookup_df = make_df(spark, lookup_rows, "key bigint, name string")
    joined_df = join_lookup(df, lookup_df, "key", how)
    expected_df = df.join(lookup_df.distinct(), "key", how)
    assert joined_df.columns == expected_df.columns
    assert Counter(collect_rows(joined_df)) == Counter(collect_rows(expected_df))


@pytest.mark.parametrize(
    ("look_up", "key", "entry", "listed"),
    [
        (league_links, "dst", "page_id", range(100)),
        (tokens.exclude_words, "word", "word", [7]),
    ],
)
def test_large_lookup_keeps_hot_key_spread_across_partitions(
    spark, as_if_large, look_up, key, entry, listed
):
    df = spark.range(0, 1200, 1, 4).select(
        expr("string(if(id % 3 = 0, 0, id))").alias(key)
    )
    filtered_df = look_up(
        df, make_df(spark, [(str(value),) for value in listed], f"{entry} string")
    )
    key_partitions = collect_rows(filtered_df.select(key, spark_partition_id()))
    assert (
        list(
            Counter(
                partition_id for value, partition_id in key_partitions if value == "0"
            ).values()
        )
        == [100] * 4
    )


def test_checkpointed_union_writes_each_row_once_per_tier(spark):
    base_df = materialize(spark.range(100))
    rows_read = track_rows_read(spark)
    union = CheckpointedUnion(base_df, fan_in=3)
    for i in range(1, 29):
        union.add(base_df.select(lit("ignored"), (col("id") + 100 * i).alias("id")))
    assert rows_read() == 3 * 2700
    assert sorted(collect_rows(union.rows)) == [(i,) for i in range(2900)]
