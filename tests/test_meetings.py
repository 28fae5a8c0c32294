"""Test that betweenness searches shuffle packed rows and stay exact however they are batched."""

from __future__ import annotations

import random

import pytest

from linklex.graph.betweenness import betweenness
from tests import brute_force
from tests.support import track_rows_shuffled, make_df, collect_rows


def test_betweenness_shuffles_fewer_rows_than_edges(spark):
    links = [(src, dst) for src in range(400) for dst in range(400) if (src + dst) % 2]
    nodes_df = spark.range(400).toDF("node")
    edges_df = make_df(spark, links, "src bigint, dst bigint")
    rows_shuffled = track_rows_shuffled(spark)
    scores = collect_rows(betweenness(nodes_df, edges_df, max_error=10, pairs=16))
    assert len(scores) == 400 and all(score > 0 for _, score, _ in scores)
    assert rows_shuffled() < len(links)


def test_betweenness_is_exact_when_pairs_are_searched_in_batches(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("linklex.graph.meetings._LARGEST_SLICE", 8)
    monkeypatch.setattr("linklex.graph.meetings._FOLLOWED_PER_TASK", 2000)
    monkeypatch.setattr("linklex.graph.link_lists._ROWS_AT_ONCE", 500)
    rng = random.Random(7)
    pages = [f"page {i}" for i in range(30)]
    links = {tuple(rng.sample(range(30), 2)) for _ in range(120)}
    links = sorted(
        links | {link for page in range(1, 30) for link in [(0, page), (page, 0)]}
    )
    links = [(src, dst) for src, dst in links if dst or src % 3]
    edges_df = make_df(
        spark,
        [(pages[src], pages[dst]) for src, dst in links],
        "src string, dst string",
    )
    nodes_df = make_df(spark, [(page,) for page in pages], "node string")
    scores = dict(collect_rows(betweenness(nodes_df, edges_df).drop("standard_error")))
    expected = {
        pages[page]: score for page, score in brute_force.betweenness(links).items()
    }
    assert scores == pytest.approx(expected)
