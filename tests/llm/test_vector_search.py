"""Tests that compare M-tree forest search with brute-force scoring of every pair."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from linklex.llm import vector_search
from linklex.llm.mtree import NO_CHILD, BestFirstSearch, bulk_load
from linklex.llm.vector_queries import top_inner_product_matches
from linklex.llm.vector_search import TOP_PAGE, MetricForest
from linklex.scratch import materialize_with_count
from tests.llm.embeddings import (
    make_blobs,
    make_edge_case_embeddings,
    quantize_embeddings,
    make_vector_df,
    write_embeddings,
)
from tests.support import collect_rows


def brute_force_top_k(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    result = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in rows if n != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        result += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked]
    return sorted(result)


def search_locally(
    tree, vectors: np.ndarray, query_slice: slice, k: int
) -> BestFirstSearch:
    ids = np.arange(len(vectors))
    search = BestFirstSearch(tree, ids[query_slice], vectors[query_slice], k)
    rows = list(enumerate(vectors.tolist()))
    expected = [
        (query, n, score)
        for query, _, n, score in brute_force_top_k(rows, rows[query_slice], k)
    ]
    assert list(zip(*(column.tolist() for column in search.run()))) == expected
    return search


@settings(max_examples=150, deadline=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 60), st.integers(0, 3)),
        elements=st.integers(-4, 4),
    ),
    st.sampled_from([1, 10**8]),
    st.integers(2, 6),
    st.integers(1, 5),
)
def test_tree_search_is_exact_with_ties_and_large_values(vectors, scale, page_size, k):
    vectors = vectors * scale + vectors[::-1] % 2
    search_locally(
        bulk_load(np.arange(len(vectors)), vectors, page_size), vectors, slice(None), k
    )


@settings(max_examples=150, deadline=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 60), st.integers(0, 3)),
        elements=st.integers(-4, 4),
    ),
    st.sampled_from([1, 10**8]),
)
def test_min_score_keeps_all_hits_at_or_above_threshold(vectors, scale):
    vectors, ids = vectors * scale + vectors[::-1] % 2, np.arange(len(vectors))
    rows = list(enumerate(vectors.tolist()))
    min_scores = vectors @ vectors[0]
    search = BestFirstSearch(
        bulk_load(ids, vectors, 3), ids, vectors, 5, min_scores.astype(np.float64)
    )
    actual = list(zip(*(column.tolist() for column in search.run())))
    top_k = [
        (query, n, score) for query, _, n, score in brute_force_top_k(rows, rows, 5)
    ]
    assert (
        {hit for hit in top_k if hit[2] >= min_scores[hit[0]]}
        <= set(actual)
        <= set(top_k)
    )
    assert all(
        score >= min_scores[query] - abs(min_scores[query]) // 10**15
        for query, _, score in actual
    )


def test_page_size_radius_and_parent_distance_invariants():
    vectors = np.vstack([make_blobs(1, 600, 5, 8, 50), np.ones((300, 5), np.int64)])
    tree = bulk_load(np.arange(900), vectors, page_size=8)
    squared_norms = (tree.vector**2).sum(axis=1)
    points = np.column_stack(
        [tree.vector, np.sqrt(squared_norms.max() - squared_norms)]
    )

    def check_and_collect_leaves(page: int) -> list[int]:
        leaves = []
        for entry in np.flatnonzero(tree.page == page):
            if (child := tree.child[entry]) == NO_CHILD:
                leaves.append(entry)
                continue
            distances = np.linalg.norm(points - points[entry], axis=1)
            child_mask = tree.page == child
            np.testing.assert_allclose(
                tree.parent_distance[child_mask], distances[child_mask]
            )
            leaves += (subtree_leaves := check_and_collect_leaves(child))
            assert distances[subtree_leaves].max() == pytest.approx(tree.radius[entry])
        return leaves

    assert sorted(tree.vec_id[check_and_collect_leaves(0)]) == list(range(900))
    assert np.bincount(tree.page).max() <= 8


def test_radius_and_parent_distance_pruning_each_reduce_inner_products_on_clustered_vectors():
    vectors = make_blobs(2, 12_000, 6, 150, 25)
    vectors = (2000 * vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(
        np.int64
    )
    tree = bulk_load(np.arange(12_000), vectors, page_size=32)
    query_slice = slice(0, 30)
    num_products = search_locally(tree, vectors, query_slice, 10).computed
    assert num_products < 0.03 * 30 * 12_000

    class SearchWithoutParentPruning(BestFirstSearch):
        def _score(self, query_indices, entries, mask):
            return super()._score(query_indices, entries, np.ones_like(mask))

    (
        baseline := SearchWithoutParentPruning(
            tree, np.arange(30), vectors[query_slice], 10
        )
    ).run()
    assert num_products < 0.9 * baseline.computed


def test_reloaded_forest_matches_brute_force_across_trees_and_blocks(
    spark, as_if_large, tmp_path
):
    rows = list(
        enumerate(make_blobs(3, 400, 4, 5, 300).tolist() + [[900, 900, 900, 900]] * 200)
    )
    original_forest = MetricForest.build(
        make_vector_df(spark, rows), numbers_per_tree=70 * 4, page_size=6
    )
    original_forest.entries.write.parquet(str(tmp_path / "forest"))
    forest = MetricForest.from_table(spark.read.parquet(str(tmp_path / "forest")))
    result_df = forest.search(
        make_vector_df(spark, rows[::9]), k=4, numbers_per_block=20 * 4
    )
    assert forest.trees == 9 and sorted(collect_rows(result_df)) == brute_force_top_k(
        rows, rows[::9], 4
    )


def test_search_prunes_most_trees_on_clustered_vectors(spark, monkeypatch):
    def spy_hits(forest, visits_df, *args):
        hits_df, hit_count = materialize_with_count(
            original_hits(forest, visits_df, *args)
        )
        counts_per_round.append((visits_df.count(), hit_count))
        return hits_df

    counts_per_round = []
    original_hits = MetricForest._hits
    monkeypatch.setattr(MetricForest, "_hits", spy_hits)
    vectors = make_blobs(5, 6000, 8, 60, 25)
    vectors = (2000 * vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(
        np.int64
    )
    rows = list(enumerate(vectors.tolist()))
    forest = MetricForest.build(
        make_vector_df(spark, rows), numbers_per_tree=200 * 8, page_size=16
    )
    result_df = forest.search(make_vector_df(spark, rows[::100]))
    assert sorted(collect_rows(result_df)) == brute_force_top_k(rows, rows[::100], 10)
    total_visits, total_hits = map(sum, zip(*counts_per_round))
    assert (
        forest.trees == 30 and total_visits < 0.1 * 60 * 30 and total_hits < 2 * 60 * 10
    )


def test_skewed_data_is_balanced_across_trees_and_search_stays_exact(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "_MAX_BLOCK_COUNTS", 3)
    coarse, fine = np.random.default_rng(6).integers(-3, 4, (2, 600, 3))
    vectors = np.vstack([coarse * 10**8 + fine % 2, np.full((300, 3), 3 * 10**8 + 1)])
    rows = list(enumerate(vectors.tolist()))
    queries = [*rows[::20], (900, [0, 0, 0]), (901, [-1]), (902, [1, -1, 2, 9, 9])]
    vectors_df = make_vector_df(spark, rows + rows[::9])
    forest = MetricForest.build(vectors_df, numbers_per_tree=100 * 3, page_size=8)
    tree_sizes = dict(
        collect_rows(
            forest.entries.filter(f"child = {NO_CHILD}").groupBy("tree").count()
        )
    )
    assert sum(tree_sizes.values()) == 900 and max(tree_sizes.values()) < 130
    result_df = forest.search(make_vector_df(spark, queries), k=7, numbers_per_block=50)
    assert sorted(collect_rows(result_df)) == brute_force_top_k(rows, queries, 7)


def test_searches_all_trees_when_first_tree_has_fewer_than_k_hits(spark):
    rows = list(enumerate(make_blobs(7, 30, 2, 5, 10).tolist()))
    forest = MetricForest.build(make_vector_df(spark, rows), numbers_per_tree=4 * 2)
    result_df = forest.search(make_vector_df(spark, rows), k=12)
    assert sorted(collect_rows(result_df)) == brute_force_top_k(rows, rows, 12)
    with pytest.raises(ValueError, match="top page"):
        MetricForest.from_table(forest.entries.filter(f"page != {TOP_PAGE}"))


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [3, 4]),
        (2, []),
        (3, [1, -2, 5]),
        (-(2**63), [2**31, 1]),
        (7, [1] * 5000),
    ]
    rows = [*valid_rows, valid_rows[0], (None, [9, 9]), (5, None), (6, [None, 1])]
    result_df = MetricForest.build(make_vector_df(spark, rows)).search(
        make_vector_df(spark, rows)
    )
    assert sorted(collect_rows(result_df)) == brute_force_top_k(
        valid_rows, valid_rows, 10
    )


def test_empty_input_returns_no_rows_and_float_vectors_raise(spark):
    empty_df = make_vector_df(spark, [])
    single_row_df = make_vector_df(spark, [(1, [1])])
    assert MetricForest.build(empty_df).search(single_row_df).collect() == []
    forest = MetricForest.build(single_row_df)
    assert (
        forest.search(empty_df).collect()
        == forest.search(single_row_df).collect()
        == []
    )
    with pytest.raises(ValueError, match="quantize"):
        forest.search(single_row_df.selectExpr("vec_id", "array(0.5d) as vector"))


def test_top_inner_product_matches_ranks_all_embeddings_for_every_hundredth_id(
    spark, tmp_path
):
    result_df = top_inner_product_matches(
        spark, write_embeddings(tmp_path, make_edge_case_embeddings())
    )
    rows = quantize_embeddings(make_edge_case_embeddings(), 1024)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted(collect_rows(result_df)) == brute_force_top_k(
        rows, [r for r in rows if r[0] % 100 == 0], 10
    )
