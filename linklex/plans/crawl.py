"""Reports on the crawled link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    desc,
    greatest,
    least,
    lit,
    when,
)

from linklex.graph.cover import greedy_set_cover
from linklex.graph.triangles import count_triangles
from linklex.graph.views import distinct_links, distinct_nodes
from linklex.operators.links import compute_degrees, format_target_lists
from linklex.operators.partners import find_top_cooccurrences
from linklex.operators.ranking import build_count_histogram
from linklex.plans.site import SiteTables
from linklex.scratch import materialize, new_scratch_path
from linklex.sources.text import write_keys


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions, with reverse cumulative page counts.

    Returns ``direction`` (``in`` or ``out``), ``degree``, ``n_pages`` and ``n_at_least``.
    """
    degrees = compute_degrees(SiteTables(spark, data_dir).crawl).toDF(
        "page_id", "in", "out"
    )
    counts = degrees.unpivot([], ["in", "out"], "direction", "cnt")
    return build_count_histogram(counts, ["direction"]).select(
        "direction",
        col("cnt").alias("degree"),
        col("equal").alias("n_pages"),
        (col("equal") + col("greater")).alias("n_at_least"),
    )


def mutual_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of pages that link to each other and count the links in each direction.

    Link exchanges inflate popularity. Returns ``page_a`` (the smaller id), ``page_b``, ``cnt_ab``
    and ``cnt_ba``.
    """
    src, dst = col("src"), col("dst")
    return (
        SiteTables(spark, data_dir)
        .crawl.filter(src != dst)
        .groupBy(least(src, dst).alias("page_a"), greatest(src, dst).alias("page_b"))
        .agg(count_if(src < dst).alias("cnt_ab"), count_if(src > dst).alias("cnt_ba"))
        .filter((col("cnt_ab") > 0) & (col("cnt_ba") > 0))
    )


def co_cited_pages(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Find each page's top ``n`` co-cited pages, requiring at least two shared sources.

    Returns ``page_id``, ``related_id``, the number of ``shared`` sources and a 1-based ``pos``.
    Ties are broken by descending id. Duplicate links and self-links are ignored.
    """
    links = distinct_links(SiteTables(spark, data_dir).crawl).filter(
        col("src") != col("dst")
    )
    related = find_top_cooccurrences(
        links.toDF("group", "item"), n, min_shared=2, tie_break=desc
    )
    return related.toDF("page_id", "related_id", "shared", "pos")


def page_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's neighbour count, triangle count and local clustering coefficient.

    The graph is treated as undirected. Returns ``page_id``, ``neighbours``, ``triangles`` and
    ``clustering``, which is 0 for pages with fewer than two neighbours.
    """
    crawl = SiteTables(spark, data_dir).crawl
    degree = col("neighbours").cast("double")
    clustering = when(degree > 1, 2 * col("triangles") / (degree * (degree - 1)))
    return (
        distinct_nodes(crawl)
        .join(count_triangles(crawl), "node", "left")
        .withColumnRenamed("node", "page_id")
        .withColumn("clustering", clustering)
        .fillna(0)
    )


def write_adjacency_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the crawl in link dump format, one line per source, as input for the link jobs.

    Returns ``src`` and its ``line``, with targets sorted in ascending order and duplicates kept.
    """
    target_lists = format_target_lists(
        SiteTables(spark, data_dir).crawl.select("src", "dst")
    )
    line = concat(col("src").cast("string"), lit(": "), "targets")
    lines = materialize(target_lists.select("src", line.alias("line")))
    write_keys(lines.select("line"), output or new_scratch_path(spark))
    return lines


def recrawl_plan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select pages to recrawl using a greedy set cover of all linked pages, and write their ids.

    Returns each linked ``page_id`` with a selected ``src`` that links to it. If those links still
    exist, no page has become an orphan.
    """
    cover = greedy_set_cover(distinct_links(SiteTables(spark, data_dir).crawl))
    write_keys(cover.select("src").distinct(), output or new_scratch_path(spark))
    return cover.select(col("dst").alias("page_id"), "src")
