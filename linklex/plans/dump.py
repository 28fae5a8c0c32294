"""Reports on the link dump."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    md5,
    size,
    when,
)

from linklex.functions import records
from linklex.functions.text import join_ids
from linklex.graph.boxes import mine_closed_itemsets
from linklex.graph.peeling import peel
from linklex.graph.views import distinct_links
from linklex.operators import links
from linklex.operators.ranking import rank_by_count, sort_by_key
from linklex.operators.skew import join_skewed
from linklex.operators.titles import get_latest_titles
from linklex.plans.site import SiteTables
from linklex.scratch import materialize, materialize_with_count, new_scratch_path
from linklex.sources.tables import write_table
from linklex.sources.text import write_pairs


def parse_adjacency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the dump and write the ``adjacency`` and ``rejected`` tables.

    Returns ``line_no`` and ``status`` for every line. Valid lines also have ``src``, ``targets``
    in their original order and ``n_targets``.
    """
    output = output or new_scratch_path(spark)
    lines = SiteTables(spark, data_dir).table("link_lines")
    validated = lines.withColumn("status", records.link_line_status(col("line")))
    adjacency = write_table(links.parse_adjacency(lines, "line"), f"{output}/adjacency")
    rejected = write_table(
        validated.filter(col("status") != "ok"), f"{output}/rejected"
    )
    return adjacency.select(
        "line_no",
        lit("ok").alias("status"),
        "src",
        join_ids(col("dsts")).alias("targets"),
        size("dsts").alias("n_targets"),
    ).unionByName(rejected.drop("line"), allowMissingColumns=True)


def weighted_edge_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the dump as an edge table with one row per source-target pair and its link count."""
    return write_table(
        links.aggregate_edges(SiteTables(spark, data_dir).dump_edges), output
    )


def in_degree_all(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every page's in-degree, including zeros, and write it as ``page<TAB>count`` lines."""
    degrees = materialize(links.in_degree_all(SiteTables(spark, data_dir).adjacency))
    write_pairs(sort_by_key(degrees, "page_id"), output or new_scratch_path(spark))
    return degrees


def rank_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all linked pages by in-degree, treating the whole dump as one league.

    Returns ``page_id``, ``cnt`` and ``rank``, the number of linked pages with a lower in-degree.
    """
    return rank_by_count(links.in_degree(SiteTables(spark, data_dir).dump_edges))


def dead_end_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that have a line in the dump but no outgoing links.

    Readers cannot navigate onward from these pages. A self-link counts as an outgoing link.
    Returns ``page_id`` and its in-degree as ``cnt``.
    """
    page_stats = links.compute_page_link_stats(SiteTables(spark, data_dir).adjacency)
    dead_ends = page_stats.filter((col("lines") > 0) & (col("out_links") == 0))
    return dead_ends.select("page_id", col("in_links").alias("cnt"))


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find link targets that have no line of their own in the dump.

    These are the best candidates for new pages. Returns ``page_id``, its in-degree as ``cnt`` and
    the number of distinct ``referrers``.
    """
    site = SiteTables(spark, data_dir)
    sources = site.adjacency.select(col("src").alias("page_id")).distinct()
    return (
        links.aggregate_edges(site.dump_edges)
        .groupBy(col("dst").alias("page_id"))
        .agg(F.sum("cnt").alias("cnt"), count("*").alias("referrers"))
        .join(sources, "page_id", "left_anti")
    )


def orphan_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages that iteratively deleting orphans would remove, and in which round.

    Returns ``page_id`` and ``round_no``, which is 1 for current orphans. Pages on a cycle, or
    reachable from one, are never removed.
    """
    site = SiteTables(spark, data_dir)
    sources = site.adjacency.select(col("src").alias("node"))
    removal_rounds = peel(sources, distinct_links(site.dump_edges), minimum=1)
    return removal_rounds.select("node", "wave").dropna().toDF("page_id", "round_no")


def page_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a lookup table of page titles and link counts, for labelling results by title.

    Returns ``page_id``, the latest ``title``, ``in_links``, ``out_links``, ``has_line`` and
    ``is_orphan`` for every id in the dump or the title table.
    """
    site = SiteTables(spark, data_dir)
    has_line = col("lines") > 0
    catalog = (
        get_latest_titles(site.titles, keep_untitled=True)
        .join(links.compute_page_link_stats(site.adjacency), "page_id", "full")
        .fillna(0, ["in_links", "out_links", "lines"])
        .withColumns(
            {"has_line": has_line, "is_orphan": has_line & (col("in_links") == 0)}
        )
        .drop("lines")
    )
    return write_table(catalog, output)


def input_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six data quality checks across the dump, title and league tables.

    Useful for validating inputs before running the jobs. Always returns six ``problem``, ``cnt``
    rows; ``skipped_lines`` counts lines and the others count pages.
    """
    site = SiteTables(spark, data_dir)
    titles_by_page = site.titles.dropna(subset=["page_id", "title"]).groupBy("page_id")
    page_references = [
        links.page_mentions(site.adjacency),
        titles_by_page.agg((F.min("title") != F.max("title")).alias("renamed")),
        site.league.dropna().withColumn("member", lit(True)),
    ]
    pages = (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), page_references
        )
        .groupBy("page_id")
        .agg(
            count_if(col("is_link") == 0).alias("lines"),
            (count("is_link") > 0).alias("in_dump"),
            (count("renamed") > 0).alias("titled"),
            bool_or("renamed").alias("renamed"),
            bool_or("member").alias("member"),
        )
    )
    line_count = col("lines")
    in_dump = col("in_dump")
    has_title = col("titled")
    skipped_count = site.table("link_lines").count() - coalesce(
        F.sum(line_count), lit(0)
    )
    problems = pages.agg(
        skipped_count.alias("skipped_lines"),
        count_if(line_count > 1).alias("repeated_sources"),
        count_if(in_dump & ~has_title).alias("untitled_pages"),
        count_if(has_title & (line_count == 0)).alias("titles_without_line"),
        count_if("renamed").alias("renamed_pages"),
        count_if(col("member") & ~in_dump).alias("unknown_members"),
    )
    return problems.unpivot([], problems.columns, "problem", "cnt")


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the links added or dropped between the dump and the crawl.

    Only sources present in both are compared, so links from pages the crawler missed are not
    reported as dropped. Returns ``src``, ``dst`` and ``change`` (``added`` or ``dropped``).
    """
    site = SiteTables(spark, data_dir)
    crawl_edges = site.crawl.select("src", "dst", lit(True).alias("crawled"))
    dump_edges = site.adjacency.select("src", explode_outer("dsts"), lit(False))
    edges = materialize(
        crawl_edges.union(dump_edges)
        .groupBy("src", "dst")
        .agg(bool_or(~col("crawled")).alias("old"), bool_or("crawled").alias("new"))
    )
    sources = edges.groupBy("src").agg(
        (bool_or("old") & bool_or("new")).alias("in_both")
    )
    change = when(col("new"), "added").otherwise("dropped").alias("change")
    changes = (
        edges.filter(col("old") != col("new")).select("src", "dst", change).dropna()
    )
    return join_skewed(changes, sources.filter("in_both"), ["src"], "left_semi")


def popularity_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare in-degree percentile ranks between the dump and the crawl, for pages linked in both.

    A page's ``standing`` is the fraction of those pages with a lower in-degree. This keeps the two
    datasets comparable even though the crawl may record the same link many times.
    """
    site = SiteTables(spark, data_dir)
    dump_counts = links.in_degree(site.dump_edges).toDF("page_id", "old")
    crawl_counts = links.in_degree(site.crawl).toDF("page_id", "new")
    counts, n_pages = materialize_with_count(dump_counts.join(crawl_counts, "page_id"))
    return (
        rank_by_count(
            counts.unpivot("page_id", ["old", "new"], "side", "cnt"), ["side"]
        )
        .groupBy("page_id")
        .pivot("side", ["old", "new"])
        .agg(F.max("cnt").alias("cnt"), F.max(col("rank") / n_pages).alias("standing"))
        .withColumn("move", col("new_standing") - col("old_standing"))
    )


def navigation_boxes(
    spark: SparkSession, data_dir: str, min_referrers: int = 20, min_pages: int = 3
) -> DataFrame:
    """Find sets of pages that many sources link to together, which inflates their link counts.

    Only closed frequent itemsets are reported: adding any page would reduce the referrer count.
    Returns ``page_ids`` (ascending, as a string), ``n_pages``, ``referrers`` and ``cohesion``, the
    set's referrer count divided by that of its most linked page.
    """
    edges = materialize(distinct_links(SiteTables(spark, data_dir).dump_edges))
    # A page can only be in a frequent itemset if it meets the minimum support on its own.
    frequent_pages = materialize(
        links.in_degree(edges).filter(col("cnt") >= min_referrers)
    )
    targets = frequent_pages.withColumnRenamed("page_id", "dst")
    candidate_edges = materialize(
        join_skewed(edges, targets, ["dst"], "left_semi", size="cnt")
    )
    itemsets = mine_closed_itemsets(candidate_edges, min_referrers, min_pages)
    boxes = materialize(itemsets.withColumn("page_ids", join_ids(col("pages"))))
    members = boxes.select(
        md5("page_ids").alias("box"), explode("pages").alias("page_id")
    )
    member_counts = join_skewed(members, frequent_pages, ["page_id"])
    max_counts = member_counts.groupBy("box").agg(F.max("cnt").alias("most"))
    return boxes.join(max_counts, md5("page_ids") == col("box")).selectExpr(
        "page_ids",
        "size(pages) as n_pages",
        "referrers",
        "referrers / most as cohesion",
    )
