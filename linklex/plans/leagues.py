"""Reports on leagues (selected sets of pages)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from linklex.operators.counts import sum_counts, summarize_counts
from linklex.operators.links import in_degree, league_links, aggregate_edges
from linklex.operators.ranking import rank_by_count, top_n_per_group
from linklex.operators.skew import find_hot_keys, join_skewed
from linklex.operators.titles import get_latest_titles, explode_distinct_title_words
from linklex.operators.tokens import count_tokens
from linklex.plans.site import SiteTables
from linklex.scratch import materialize


def league_backlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links in the dump to each league member, by source page.

    Useful for explaining a member's rank. Returns the member's ``page_id``, ``src`` and ``cnt``.
    """
    site = SiteTables(spark, data_dir)
    backlinks = league_links(aggregate_edges(site.dump_edges), site.league)
    return backlinks.select(col("dst").alias("page_id"), "src", "cnt")


def rank_all_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the linked members of every league, of any size, by their in-degree in the dump.

    Returns ``league_id``, ``page_id``, ``cnt`` and ``rank``, where 0 is the least popular.
    """
    site = SiteTables(spark, data_dir)
    linked_members = join_skewed(site.members, in_degree(site.dump_edges), ["page_id"])
    return rank_by_count(
        materialize(linked_members.select("league_id", "page_id", "cnt")), ["league_id"]
    )


def league_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of crawl in-degree per league, counting unlinked members as 0.

    Returns ``league_id``, ``members``, ``unlinked``, ``mean_cnt``, ``sum_cnt``, ``min_cnt``,
    ``max_cnt`` and ``var_cnt``.
    """
    statistics = summarize_counts(
        SiteTables(spark, data_dir).member_counts, ["league_id"]
    )
    return statistics.withColumnsRenamed({"n_keys": "members", "n_zeros": "unlinked"})


def league_top_words(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return each league's top ``n`` words by the number of member titles that contain them.

    Returns ``league_id``, ``word``, the member count ``cnt`` and ``pos``, in ascending count order
    within each league.
    """
    site = SiteTables(spark, data_dir)
    member_titles = join_skewed(
        site.members, get_latest_titles(site.titles), ["page_id"]
    )
    counts = count_tokens(
        explode_distinct_title_words(member_titles, site.stop_words), by=["league_id"]
    )
    return top_n_per_group(counts, ["league_id"], "word", n)


def league_link_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crawled links per league pair, with each pair's share of the source league's total.

    A link counts once for every combination of source league and target league. Returns
    ``from_league``, ``to_league``, ``cnt`` and ``share``.
    """
    site = SiteTables(spark, data_dir)
    flows = materialize(_count_league_flows(site.crawl, materialize(site.members)))
    totals = flows.groupBy("from_league").agg(
        F.sum("cnt").alias("total"), count("*").alias("flows")
    )
    share = (col("cnt") / col("total")).alias("share")
    flows_with_totals = join_skewed(flows, totals, ["from_league"], size="flows")
    return flows_with_totals.select("from_league", "to_league", "cnt", share)


def _count_league_flows(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Count edges by source league and target league.

    The endpoint in fewer leagues is joined first, and counts are pre-aggregated before the other
    endpoint is joined. This avoids a per-link fan-out for pages that belong to many leagues.
    """
    links = aggregate_edges(edges)
    leagues_per_page = members.groupBy("page_id").count()
    for endpoint in ("src", "dst"):
        league_counts = leagues_per_page.toDF(endpoint, f"{endpoint}_leagues")
        links = join_skewed(
            links, league_counts, [endpoint], hot=find_hot_keys(edges, [endpoint])
        )

    links = materialize(
        links.withColumn("swap", col("src_leagues") > col("dst_leagues"))
    )
    links = links.selectExpr(
        "if(swap, dst, src) as first", "if(swap, src, dst) as second", "swap", "cnt"
    )
    partial_flows = join_skewed(links, members.toDF("first_league", "first"), ["first"])
    partial_flows = materialize(
        sum_counts(partial_flows, "first_league", "second", "swap")
    )
    flows = join_skewed(
        partial_flows, members.toDF("second_league", "second"), ["second"]
    ).selectExpr(
        "if(swap, second_league, first_league) as from_league",
        "if(swap, first_league, second_league) as to_league",
        "cnt",
    )
    return sum_counts(flows, "from_league", "to_league")
