"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from linklex.llm import crowds, documents, forest, queries, queries_sql
from linklex.llm.near_dedup import group_near_duplicates
from linklex.llm.shingles import SimilarityThreshold, signature
from linklex.scratch import materialize
from tests.llm.corpus import (
    SCHEMA,
    make_df_with_conflicting_columns,
    min_id_by_component,
    make_edge_case_rows,
    words,
)
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    run_sql,
    get_sample_data_dir,
)


def get_shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def find_similar_pairs(rows: list[tuple], percent: int) -> list[tuple[int, int]]:
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    return [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2)
        if left_set
        and 100 * len(left_set & right_set) >= percent * len(left_set | right_set)
    ]


def make_near_duplicates(
    rng: random.Random, count: int, length: int = 150
) -> list[str]:
    """Return a random text followed by copies with up to five words replaced, deleted or inserted."""
    original, copies = words(rng, length), []
    for _ in range(count):
        copy = list(original)
        for _ in range(rng.randint(1, 5)):
            pos = rng.randrange(len(copy))
            copy[pos : pos + 1] = words(rng, rng.choice([0, 1, 1, 2]))
        copies.append(copy)
    return [" ".join(text) for text in (original, *copies)]


def test_large_clusters_chains_and_boilerplate_match_all_pairs_reference(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(8)
    chain_words = words(rng, 300)
    footer = words(rng, 60)
    texts = (
        make_near_duplicates(rng, 250)
        + make_near_duplicates(rng, 120)[1:]
        + make_near_duplicates(rng, 4)
    )
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 7)]
    texts += [" ".join(words(rng, rng.randint(1, 30)) + footer) for _ in range(120)]
    texts += [texts[3].upper()] * 40
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))

    monkeypatch.setattr(documents, "MAX_BROADCAST_IDS", 10)
    component_ids = min_id_by_component(
        [doc_id for doc_id, _ in rows], find_similar_pairs(rows, 85)
    )
    expected = [
        (n, len(get_shingles(text)), component_ids[n], component_ids[n] == n)
        for n, text in rows
    ]
    result = group_near_duplicates(
        make_df_with_conflicting_columns(spark, rows), SimilarityThreshold(85)
    ).drop("text_hash")
    assert sorted(collect_rows(result)) == sorted(expected)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    base = [f"w{i}" for i in range(24)]
    boundary_rows = [
        (20, " ".join(base)),
        (21, " ".join(base[:20])),
        (22, " ".join(base[5:])),
    ]
    short_rows = [
        (30, "one two"),
        (31, "ONE\n two"),
        (None, "one two"),
        (32, "É"),
        (33, "é"),
    ]
    rows = make_edge_case_rows() + boundary_rows + short_rows
    duplicate_of = {6: 5, 21: 20, 31: 30}
    expected = Counter(
        (n, len(get_shingles(text)), component_id, component_id == n)
        for n, text in rows
        for component_id in [30 if text == "one two" else duplicate_of.get(n, n)]
    )
    assert (
        Counter(
            collect_rows(
                group_near_duplicates(
                    make_df_with_conflicting_columns(spark, rows)
                ).drop("text_hash")
            )
        )
        == expected
    )


def test_large_cluster_has_bounded_candidate_pairs_and_none_once_connected(spark):
    docs = make_df(
        spark, list(enumerate(make_near_duplicates(random.Random(9), 1500))), SCHEMA
    )
    signatures_df = docs.select("doc_id", signature("text", 5, 20).alias("s")).select(
        "doc_id", "s.*"
    )
    trees = forest.build_lsh_forest(
        materialize(signatures_df), SimilarityThreshold(), leaf_size=8
    )
    assert (
        forest.generate_candidate_pairs(trees, SimilarityThreshold()).count() < 8 * 1500
    )

    connected = crowds.store_shingle_sets(
        docs.withColumn("component_id", lit(0)), SimilarityThreshold()
    )
    assert crowds.cross_component_candidates(connected, SimilarityThreshold()).isEmpty()


def make_templated_pages(rng: random.Random, count: int) -> list[tuple]:
    """Generate pages from a 400-word template, filling each of its 14 slots with one of 8 values."""
    template, pages = words(rng, 400), []
    for doc_id in range(count):
        template[10::28] = [f"slot{slot}value{rng.randrange(8)}" for slot in range(14)]
        pages.append((doc_id, " ".join(template)))
    return pages


def test_templated_pages_yield_few_candidate_pairs_without_losing_recall(spark):
    rows = make_templated_pages(random.Random(10), 500)
    threshold = SimilarityThreshold(85)
    docs = make_df(spark, rows, SCHEMA)
    similar_pairs = find_similar_pairs(rows, 85)
    singletons = crowds.store_shingle_sets(
        docs.withColumn("component_id", col("doc_id")), threshold
    )
    assert (
        0
        < len(similar_pairs)
        <= crowds.cross_component_candidates(singletons, threshold).count()
        < 0.01 * 500 * 499 / 2
    )

    result = group_near_duplicates(docs, threshold).select("doc_id", "component_id")
    assert dict(collect_rows(result)) == min_id_by_component(
        list(range(500)), similar_pairs
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_exact_search_finds_all_cross_component_pairs(spark, as_if_large, percent):
    rng = random.Random(percent)
    threshold = SimilarityThreshold(percent)
    texts = [
        text
        for length in (12, 40, 90)
        for text in make_near_duplicates(rng, 40, length)
    ]
    rows = list(enumerate([*texts, texts[0].upper()]))
    docs = make_df(spark, rows, SCHEMA).withColumn("component_id", col("doc_id") % 50)
    actual = collect_rows(
        crowds.cross_component_links(
            crowds.store_shingle_sets(docs, threshold), threshold
        )
    )
    expected = [
        (left_id, right_id)
        for left_id, right_id in find_similar_pairs(rows, percent)
        if (left_id - right_id) % 50
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected


def test_lower_threshold_or_miss_rate_requires_more_trees():
    assert forest.required_tree_count(SimilarityThreshold(85), 1e-4) == 20
    assert forest.required_tree_count(SimilarityThreshold(80), 1e-4) > 20
    assert forest.required_tree_count(SimilarityThreshold(85), 1e-6) > 20


def test_query_matches_reference_sql(spark):
    sample_dir = get_sample_data_dir("sf0.01")
    expected = run_sql(queries_sql.NEAR_DUPLICATES, sample_dir)
    assert_same_rows(queries.near_duplicates(spark, sample_dir).toArrow(), expected)
