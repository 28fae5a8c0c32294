"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

import linklex
from linklex.graph.propagation import LinkIndex
from linklex.graph.views import distinct_links, distinct_nodes
from linklex.plans import crawl, dump, search
from linklex.plans.site import SiteTables
from tests.support import get_sample_data_dir


@pytest.fixture
def site(spark):
    return SiteTables(spark, get_sample_data_dir("sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_core_jobs_shuffle_once_with_partial_aggregation_and_no_python_udfs(
    site, plan_of
):
    for df in (
        linklex.word_count(site.title_texts),
        linklex.title_count(site.title_texts, site.stop_words),
        linklex.top_words_cased(site.title_texts),
        linklex.top_title_statistics(site.title_texts),
        linklex.orphan_pages(site.adjacency),
        linklex.top_popular_links(site.adjacency),
        dump.dead_end_pages(site.spark, site.data_dir),
        crawl.mutual_links(site.spark, site.data_dir),
    ):
        plan = plan_of(df)
        assert plan.count(" Exchange ") == 1
        assert "partial_" in plan and "Python" not in plan


def test_top_n_queries_avoid_full_sort(site, plan_of):
    assert "TakeOrderedAndProject" in plan_of(linklex.top_titles(site.title_texts))
    assert "10, Partial" in plan_of(
        search.best_pages_per_word(site.spark, site.data_dir)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(site, plan_of):
    plan = plan_of(linklex.in_degree(site.crawl))
    assert "PushedFilters: [IsNotNull(dst)], ReadSchema: struct<dst:bigint>" in plan


def test_link_lines_are_split_once(site, plan_of):
    assert plan_of(site.dump_edges).count("regexp_extract_all") == 1


def test_small_league_filters_links_before_aggregation(site, plan_of):
    plan = plan_of(linklex.popularity_league(site.adjacency, site.league))
    assert (
        plan.index("partial_count")
        < plan.index("LeftSemi")
        < plan.index("explode(dsts")
    )


def test_lookup_tables_are_broadcast_only_when_small(site, configure, plan_of):
    configure("spark.sql.autoBroadcastJoinThreshold", "10")
    assert "Broadcast" not in plan_of(
        linklex.title_count(site.title_texts, site.stop_words)
    )
    assert "Broadcast" not in plan_of(
        linklex.league_links(site.dump_edges, site.league)
    )


def test_each_graph_iteration_adds_one_shuffle(site, configure, plan_of):
    configure("spark.sql.shuffle.partitions", "4")
    edges = SiteTables(site.spark, get_sample_data_dir("sf0.01")).crawl
    with LinkIndex(distinct_links(edges)) as index:
        step = index.exchange(lit(True), label=F.min("label"))
        initial_state = distinct_nodes(edges).withColumn("label", col("node"))
        plans = [
            plan_of(state)
            for state in (initial_state, step(initial_state), step(step(initial_state)))
        ]
    assert [plan.count("ENSURE_REQUIREMENTS") for plan in plans] == [1, 2, 3]
