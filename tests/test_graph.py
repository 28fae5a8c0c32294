"""Compare the graph algorithms with brute-force references on small edge-case graphs."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest

from linklex.graph import betweenness, propagation
from linklex.graph.components import connected_components, assign_group_ids
from linklex.graph.views import distinct_nodes
from linklex.plans import dump
from tests import brute_force
from tests.support import make_df, collect_rows, write_site


def _make_mixed_graph() -> list[tuple]:
    """Build a graph with a random core, a hub, inbound and outbound chains and chained cycles.

    It also includes disconnected components and isolated nodes.
    """
    rng = random.Random(7)
    core = [(rng.randrange(20), rng.randrange(20)) for _ in range(45)]
    hub = [(page, 3) for page in range(0, 20, 2)] + [(3, page) for page in range(5, 20)]
    chains = [
        *pairwise([30, 31, 32, 33, 34, 35, 3]),
        *pairwise([3, 40, 41, 42, 43, 44]),
    ]
    cycles = [
        (44, 45),
        (45, 44),
        (45, 46),
        (46, 47),
        (47, 48),
        (48, 46),
        (31, 36),
        (37, 41),
    ]
    disconnected = [(50, 51), (51, 52), (52, 50), (-7, 2**40), (-(2**63), 2**63 - 1)]
    return (
        core
        + core[:9]
        + hub
        + chains
        + cycles
        + disconnected
        + [(60, None), (61, 61), (4, None)]
    )


GRAPHS = {"mixed": _make_mixed_graph(), "without_links": [(1, None), (31, None)]}
LEAGUE = [31, 9, 9, 12, 60, 404, None]


@pytest.fixture(params=GRAPHS)
def edges(request):
    return GRAPHS[request.param]


@pytest.fixture
def site(tmp_path, edges, as_if_large):
    return write_site(
        tmp_path,
        crawl_links=[(src, dst, None) for src, dst in edges],
        league=[(member,) for member in LEAGUE],
    )


def _column_values(df, column_index: int) -> list:
    return [row[column_index] for row in sorted(collect_rows(df))]


def _group_summaries(group_by_page: dict) -> list[tuple]:
    return [(page, min(group), len(group)) for page, group in group_by_page.items()]


def test_connected_components_contracts_long_paths(spark):
    edges_df = make_df(
        spark,
        [*pairwise(range(600)), (700, 701), (702, None)],
        "src bigint, dst bigint",
    )
    components_df = assign_group_ids(
        connected_components(distinct_nodes(edges_df), edges_df, patience=4)
    )
    assert {row[1:] for row in collect_rows(components_df)} == {
        (0, 600),
        (700, 2),
        (702, 1),
    }


def test_orphan_cascade_stops_at_cycles(spark, tmp_path, edges, as_if_large):
    edges = [(src, dst) for src, dst in edges if abs(src) < 10**18]
    lines = [f"{src}: {'' if dst is None else dst}" for src, dst in edges] + [
        "99: 30 x"
    ]
    site = write_site(tmp_path, link_lines=list(enumerate(lines)))
    removal_rounds, _ = brute_force.peel(
        brute_force.get_pages(edges), brute_force.get_referrers(edges), 1
    )
    assert dict(collect_rows(dump.orphan_cascade(spark, site))) == removal_rounds


CLIQUE_EDGES = [(src, dst) for src in range(20) for dst in range(20) if src != dst]
TAIL_PAGES = list(range(100, 120))


@pytest.mark.parametrize(
    ("report", "tail", "expected"),
    [
        (dump.orphan_cascade, [*TAIL_PAGES, 0], (119, 20)),
    ],
)
def test_clique_edges_are_pruned_while_traversing_tail(
    spark, tmp_path, monkeypatch, report, tail, expected
):
    index_sizes = []
    original_exchange = propagation.LinkIndex.exchange

    def exchange_spy(index, *args, **kwargs):
        index_sizes.append(index.size)
        return original_exchange(index, *args, **kwargs)

    monkeypatch.setattr(propagation.LinkIndex, "exchange", exchange_spy)
    monkeypatch.setattr(propagation, "STEPS_BEFORE_SHEDDING", 4)
    edges = CLIQUE_EDGES + list(pairwise(tail))
    site = write_site(
        tmp_path,
        crawl_links=[(*edge, None) for edge in edges],
        link_lines=[
            (line_no, f"{src}: {dst}") for line_no, (src, dst) in enumerate(edges)
        ],
        league=[(1,)],
    )
    result = sorted(collect_rows(report(spark, site)))
    assert result[-1] == expected and len(result) == len(
        {row[0] for row in result}
    ) in (20, 40)
    assert index_sizes[0] > len(CLIQUE_EDGES) and max(index_sizes[1:]) <= 2 * len(tail)
