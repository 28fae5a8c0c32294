"""Test shuffle volume, disk cleanup and block-partitioned correctness of expensive reports."""

from __future__ import annotations

import math
import random
import time
from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from linklex.graph import propagation
from linklex.learning import topics
from linklex.plans import edits
from linklex.plans.crawl import co_cited_pages
from linklex.plans.crawl_sql import CO_CITED_PAGES
from linklex.scratch import materialize
from tests import brute_force
from tests.support import (
    at,
    track_rows_shuffled,
    make_df,
    collect_rows,
    run_sql,
    write_site,
)

NUM_PAGES = 600


def _make_random_edges() -> list[tuple[int, int]]:
    """Return random edges with duplicates, self-loops, sinks and two hubs linking to all pages."""
    rng = random.Random(4)
    links = [
        (src, rng.randrange(NUM_PAGES))
        for src in range(NUM_PAGES - 200)
        for _ in range(25)
    ]
    return links + [(hub, page) for hub in (0, 1) for page in range(NUM_PAGES)]


LINKS = _make_random_edges()


@pytest.fixture
def site(tmp_path, as_if_large):
    crawl_links = [(*link, None) for link in LINKS]
    return write_site(
        tmp_path, crawl_links=crawl_links, league=[(0,), (7,), (NUM_PAGES - 1,)]
    )


def test_materialize_cleans_up_upstream_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    deadline = time.monotonic() + 30
    materialized_df = materialize(spark.range(1000).repartition(3, "id"))
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert len(materialized_df.collect()) == 1000


def test_label_propagation_sends_votes_only_to_active_neighbours(spark, monkeypatch):
    vote_counts = []
    original_relay = propagation.LinkIndex.relay

    def relay_spy(index, sending):
        def step(state):
            relayed_df = original_relay(index, sending)(state)
            vote_counts.append(relayed_df.filter("arrived").count())
            return relayed_df

        return step

    monkeypatch.setattr(propagation.LinkIndex, "relay", relay_spy)
    monkeypatch.setattr(propagation, "STEPS_PER_SAVE", 1)
    links = [*combinations(range(10), 2), *pairwise(range(9, 13))]
    labels = {0: "art", 1: "food"}
    edges_df = make_df(spark, links, "src bigint, dst bigint")
    labels_df = make_df(spark, list(labels.items()), "page_id bigint, topic string")
    actual = dict(
        collect_rows(topics.classify_by_neighbours(edges_df, labels_df, ballots=2))
    )
    assert actual == brute_force.propagate_topic_labels(links, labels, 2)
    assert sum(vote_counts) <= 2 * 2 * len(links)


def test_link_history_shuffles_links_of_unedited_pages_once(spark, tmp_path):
    targets = " ".join(map(str, range(50)))
    lines = [f"{src}: {targets}" for src in [*range(100), 5]]
    site = write_site(
        tmp_path,
        link_lines=list(enumerate(lines)),
        page_updates=[(1, 0, [77], False, at())],
    )
    rows_shuffled = track_rows_shuffled(spark)
    history = collect_rows(edits.link_history(spark, site))
    dump_rows = [
        (src, dst, 1, None, None if src else at())
        for src in range(100)
        for dst in range(50)
    ]
    assert Counter(history) == Counter([*dump_rows, (0, 77, 1, at(), None)])
    assert rows_shuffled() < 2 * len(dump_rows)


def test_co_citation_does_not_shuffle_pairs_with_single_shared_source(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(3)
    links = [
        (-src, dst, None)
        for src in range(1, 200)
        for dst in rng.sample(range(5000), 60)
    ]
    site = write_site(tmp_path, crawl_links=links)
    rows_shuffled = track_rows_shuffled(spark)
    actual = collect_rows(co_cited_pages(spark, site))
    assert actual and sorted(actual) == sorted(
        collect_rows(run_sql(CO_CITED_PAGES, site))
    )
    assert rows_shuffled() < 10 * len(links)


def test_co_citation_matches_sql_with_skew_duplicates_and_nulls(
    spark, tmp_path, as_if_large
):
    rng = random.Random(5)
    adjacency_lists = [
        [0, 1 + src % 2, *rng.sample(range(300), 5)] for src in range(150)
    ]
    adjacency_lists += [
        *adjacency_lists[:20],
        range(140),
        range(140),
        range(70, 210),
        [7],
        [None, None],
    ]
    links = [
        (src, dst, None)
        for src, targets in enumerate(adjacency_lists)
        for dst in targets
    ]
    links += [*links[::9], (3, None, None), (None, 0, None), (None, 299, None)]
    site = write_site(tmp_path, crawl_links=links)
    actual = collect_rows(co_cited_pages(spark, site))
    assert sorted(actual) == sorted(collect_rows(run_sql(CO_CITED_PAGES, site)))


def test_empty_crawl_has_no_co_citations(spark, tmp_path):
    assert collect_rows(co_cited_pages(spark, write_site(tmp_path))) == []
