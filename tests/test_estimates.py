"""Compare estimates with exact results on data large enough to exceed sketch capacity."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from linklex.plans import estimates
from linklex.sketches.frequencies import DEPTH, WIDTH, estimate_in_degree
from tests import brute_force
from tests.support import (
    at,
    make_df,
    collect_rows,
    run_sql,
    get_sample_data_dir,
    write_site,
)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(5)
    words = [f"w{int(400_000 ** rng.random())}" for _ in range(160_000)] + [
        "\x01"
    ] * 400
    links = [
        (rng.randrange(90_000), int(rng.paretovariate(0.4)) % 10**9)
        for _ in range(200_000)
    ]
    return {
        "titles": [(n, n, word, at(days=n % 3)) for n, word in enumerate(words)]
        + [(-1, 1, None, at(days=9)), (-2, 1, "the", at(days=9))],
        "stop_words": [("the",), (None,)],
        "crawl_links": [
            (*link, None) for link in links + [(1, None), (-5, -5), (-5, -5)]
        ],
        "league": [(page,) for page in [*range(200), 3, None]],
        "league_members": [(1, page) for page in range(60_000)]
        + [(2, page) for page in (1, 1, 2, 50, -9, None)]
        + [(3, None)],
    }


@pytest.fixture(scope="module")
def site(tmp_path_factory, tables):
    return write_site(tmp_path_factory.mktemp("large"), **tables)


@pytest.fixture(scope="module")
def in_degree(tables):
    return Counter(dst for _, dst, _ in tables["crawl_links"] if dst is not None)


@pytest.fixture(scope="module")
def referrers(tables):
    return brute_force.get_referrers([link[:2] for link in tables["crawl_links"]])


@pytest.fixture(scope="module")
def dated_words(tables):
    return [
        (seen_at.date(), word.strip("\x01"))
        for n, _, word, seen_at in tables["titles"]
        if n >= 0
    ]


def test_approx_vocabulary_size_from_compact_stored_sketches(
    spark, site, tables, dated_words, tmp_path
):
    result = sorted(
        collect_rows(
            estimates.approx_vocabulary_size(spark, site, str(tmp_path / "days"))
        )
    )
    assert [row[:2] for row in result] == sorted(
        Counter(day for day, _ in dated_words).items()
    )
    for day, _, daily_size, cumulative_size in result:
        assert daily_size == pytest.approx(
            len({w for d, w in dated_words if d == day}), rel=0.05
        )
        assert cumulative_size == pytest.approx(
            len({w for d, w in dated_words if d <= day}), rel=0.05
        )
    assert (
        max(map(len, pq.read_table(tmp_path / "days")["sketch"].to_pylist())) < 17_000
    )

    duplicated_titles = [
        (n, *title[1:]) for n, title in enumerate(tables["titles"][::-1] * 2)
    ]
    duplicated_site = write_site(
        tmp_path / "twice", titles=duplicated_titles, stop_words=tables["stop_words"]
    )
    duplicated_result = sorted(
        collect_rows(estimates.approx_vocabulary_size(spark, duplicated_site))
    )
    assert [row[2:] for row in duplicated_result] == [row[2:] for row in result]


def test_approx_frequent_words(spark, site, dated_words):
    counts = Counter(word for _, word in dated_words)
    total = len(dated_words)
    result = collect_rows(estimates.approx_frequent_words(spark, site))
    assert {word for word, cnt in counts.items() if cnt >= total / 1000} <= {
        r[0] for r in result
    }
    for word, estimate, reported_total in result:
        assert counts[word] >= total / 2000 >= abs(estimate - counts[word])
        assert reported_total == total


def test_approx_distinct_referrers(spark, site, in_degree, referrers):
    result = collect_rows(estimates.approx_distinct_referrers(spark, site))
    assert {page: cnt for page, cnt, _ in result} == in_degree
    for page, cnt, estimate in result:
        assert 1 <= estimate <= cnt
        assert estimate == pytest.approx(len(referrers[page]), rel=0.05, abs=1)


def test_stored_sketch_estimates_in_degree_for_any_league(
    spark, site, in_degree, tmp_path
):
    result = collect_rows(estimates.approx_league_in_degree(spark, site, str(tmp_path)))
    assert sorted(page for page, *_ in result) == list(range(200))
    for page, estimate, total in result:
        assert in_degree[page] <= estimate <= in_degree[page] + 3
        assert total == in_degree.total()

    sketch_df = spark.read.parquet(str(tmp_path))
    assert sketch_df.count() == DEPTH * WIDTH
    assert (
        collect_rows(
            estimate_in_degree(sketch_df, make_df(spark, [(3,)], "page_id bigint"))
        )[0]
        in result
    )


def test_approx_quantiles_are_observed_values_within_rank_error(
    spark, site, tables, in_degree
):
    degrees_by_league = defaultdict(list)
    for league, page in set(tables["league_members"]) - {(2, None), (3, None)}:
        degrees_by_league[league].append(in_degree[page])
    result = collect_rows(estimates.approx_in_degree_quantiles(spark, site))
    assert {row[:2] for row in result} == {(1, 60_000), (2, 4)}
    for league, size, *values in result:
        sorted_degrees = sorted(degrees_by_league[league])
        tolerance = size / 1000 + 1
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = bisect_left(sorted_degrees, value) + 1
            max_rank = bisect_right(sorted_degrees, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )


def test_approx_referrer_overlap(spark, site, in_degree, referrers):
    top_pages = sorted(
        sorted(in_degree, key=lambda page: (in_degree[page], page))[-20:]
    )
    exact_jaccard = {
        (a, b): len(referrers[a] & referrers[b]) / len(referrers[a] | referrers[b])
        for a, b in combinations(top_pages, 2)
    }
    result = collect_rows(estimates.approx_referrer_overlap(spark, site))
    assert {(a, b): overlap for a, b, overlap in result} == pytest.approx(
        exact_jaccard, abs=0.03
    )


def test_approx_reach_is_within_tolerance_and_ignores_duplicates_and_self_loops(
    spark, as_if_large, tmp_path
):
    edges = collect_rows(
        run_sql("SELECT src, dst FROM crawl_links", get_sample_data_dir("sf0.001"))
    )
    result = dict(
        collect_rows(estimates.approx_page_reach(spark, get_sample_data_dir("sf0.001")))
    )
    assert sorted(result) == brute_force.get_pages(edges)
    sources = brute_force.get_referrers(edges)
    for page, estimate in result.items():
        exact = sum(
            hops <= 3 for hops in brute_force.bfs_distances(page, sources).values()
        )
        assert estimate == pytest.approx(exact, rel=0.15)

    noisy_edges = edges[::-1] * 2 + [(page, page) for page in result]
    site = write_site(tmp_path, crawl_links=[(*edge, None) for edge in noisy_edges])
    assert dict(collect_rows(estimates.approx_page_reach(spark, site))) == result
