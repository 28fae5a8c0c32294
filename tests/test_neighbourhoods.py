"""Test that packed HLL sketches match Spark's estimates without shuffling a row per edge."""

from __future__ import annotations

import random

from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union

from linklex.sketches.distinct import reach
from tests import brute_force
from tests.support import track_rows_shuffled, make_df, collect_rows


def _expected_sketch_estimates(spark, edges: list[tuple], max_hops: int) -> list[tuple]:
    """Return Spark's built-in HLL estimate for each page's exact in-neighbourhood."""
    referrers = brute_force.get_referrers(edges)
    member_rows = []
    for page in brute_force.get_pages(edges):
        neighbourhood = {page}
        for _ in range(max_hops):
            neighbourhood = neighbourhood.union(
                *(referrers[member] for member in neighbourhood)
            )
        member_rows += [(page, member) for member in neighbourhood]
    grouped = make_df(spark, member_rows, "node bigint, member bigint").groupBy("node")
    sketches_df = grouped.agg(hll_sketch_agg("member", 10).alias("sketch"))
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return sorted(collect_rows(sketches_df.select("node", estimate)))


def test_reach_shuffles_fewer_rows_than_edges(spark, as_if_large):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(20_000)]
    edges += [(0, page) for page in range(1500)] + [(7, None), (-(2**63), None)]
    # These set sizes span the threshold where a sketch switches from coupon mode to dense HLL mode.
    edges += [
        (-1000 * size - page, -size) for size in range(90, 102) for page in range(size)
    ]
    expected = _expected_sketch_estimates(spark, edges, 3)
    rows_shuffled = track_rows_shuffled(spark)
    assert (
        sorted(collect_rows(reach(make_df(spark, edges, "src bigint, dst bigint"))))
        == expected
    )
    assert rows_shuffled() < len(edges)


def test_reach_matches_spark_hll_for_single_and_multiple_hops(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(500), rng.randrange(500)) for _ in range(1100)]
    for max_hops in (1, 6):
        actual = collect_rows(
            reach(make_df(spark, edges, "src bigint, dst bigint"), max_hops)
        )
        assert sorted(actual) == _expected_sketch_estimates(spark, edges, max_hops)
