"""Test the results and shuffle volume of block-partitioned traversals of a graph's dense core."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from linklex.graph import components, flooding, paths
from linklex.operators.skew import ROWS_PER_SHARD_SETTING
from linklex.scratch import materialize
from tests import brute_force
from tests.support import track_rows_shuffled, make_df, collect_rows


def _make_graph_with_tails() -> list[tuple[int, int]]:
    """Build a dense core with in/out chains, long and pendant cycles, and a separate component."""
    rng = random.Random(2)
    core_edges = [
        (src, dst) for src in range(150) for dst in range(150) if rng.random() < 0.6
    ]
    walks = [
        [*range(200, 207), 0],
        [1, *range(210, 217), 2**63 - 1],
        [2, *range(220, 227), 3],
        [4, 230, 231, 232, 230],
        [-(2**63), 212],
        [300, 301, 302, 300, 303],
    ]
    return core_edges + [edge for walk in walks for edge in pairwise(walk)]


LINKS = _make_graph_with_tails()
PAGES = brute_force.get_pages(LINKS)


@pytest.fixture(params=[4, 48], ids=["handed_over", "in_blocks"])
def graph(request, spark, configure, monkeypatch):
    configure(ROWS_PER_SHARD_SETTING, "10000")
    monkeypatch.setattr(flooding, "STEPS_IN_BLOCKS", request.param)
    nodes_df = make_df(spark, [(page,) for page in PAGES], "node bigint")
    return nodes_df, materialize(
        make_df(spark, LINKS, "src bigint, dst bigint").coalesce(1)
    )


def _to_component_rows(component_by_page: dict) -> list[tuple]:
    return sorted(
        (page, min(component), len(component))
        for page, component in component_by_page.items()
    )


def test_connected_components_shuffles_fewer_rows_than_edges(spark, graph):
    rows_shuffled = track_rows_shuffled(spark)
    labels_df = components.connected_components(
        *graph, patience=flooding.STEPS_IN_BLOCKS
    )
    assert sorted(
        collect_rows(components.assign_group_ids(labels_df))
    ) == _to_component_rows(brute_force.connected_components(LINKS))
    assert rows_shuffled() < len(LINKS) / 2


def test_strongly_connected_components_shuffles_fewer_rows_than_edges(spark, graph):
    rows_shuffled = track_rows_shuffled(spark)
    actual = collect_rows(
        components.assign_group_ids(components.strongly_connected_components(*graph))
    )
    assert sorted(actual) == _to_component_rows(brute_force.strong_components(LINKS))
    assert rows_shuffled() < len(LINKS) / 2


def test_bow_tie_classification_shuffles_fewer_rows_than_edges(spark, graph):
    descendants = set(brute_force.bfs_distances(5, brute_force.get_targets(LINKS)))
    ancestors = set(brute_force.bfs_distances(5, brute_force.get_referrers(LINKS)))
    regions = {"apart": PAGES, "attached": brute_force.connected_components(LINKS)[5]}
    regions |= {"out": descendants, "in": ancestors, "core": descendants & ancestors}
    expected = {page: region for region, pages in regions.items() for page in pages}
    rows_shuffled = track_rows_shuffled(spark)
    result_df = paths.classify_bow_tie_regions(
        *graph, make_df(spark, [(5,)], "node bigint")
    )
    assert sorted(collect_rows(result_df)) == sorted(expected.items())
    assert rows_shuffled() < len(LINKS) / 2


def test_find_nearest_origins_shuffles_fewer_rows_than_edges(spark, graph):
    origins = [-(2**63), 7, 9, 200, 2**63 - 1]
    targets = brute_force.get_targets(LINKS)
    distances = {
        origin: brute_force.bfs_distances(origin, targets) for origin in origins
    }
    candidates = {
        page: [(dist[page], o) for o, dist in distances.items() if page in dist]
        for page in PAGES
    }
    expected = [
        (page, *min(candidates[page])) for page in PAGES if candidates[page]
    ] + [(404, 0, 404)]
    origins_df = make_df(
        spark, [(origin,) for origin in [*origins, 404]], "node bigint"
    )
    rows_shuffled = track_rows_shuffled(spark)
    assert sorted(
        collect_rows(paths.find_nearest_origins(graph[1], origins_df))
    ) == sorted(expected)
    assert rows_shuffled() < len(LINKS) / 2
