"""Approximate reports that use sketches to trade a small, known error for bounded state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from linklex.operators.titles import explode_daily_words
from linklex.operators.tokens import extract_plain_words
from linklex.plans.site import SiteTables
from linklex.sketches import distinct, frequencies
from linklex.sources.tables import write_table

_PERCENTILES = (50, 90, 99)


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches of the title words and use them to estimate the vocabulary size.

    Returns the UTC ``day``, the exact ``cnt`` of occurrences, and the daily and cumulative distinct
    word counts ``day_estimate`` and ``total_estimate``, with a standard error under 1%.
    """
    site = SiteTables(spark, data_dir)
    sketches = distinct.build_daily_sketches(
        explode_daily_words(site.titles, site.stop_words)
    )
    return distinct.estimate_vocabulary_sizes(write_table(sketches, output))


def approx_frequent_words(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters that each make up at least ``share`` of all title word occurrences.

    Avoids counting every word. There are no false negatives, and no word below half the threshold
    is reported. Returns ``word``, the ``estimate`` of its count and the exact ``total``.
    """
    site = SiteTables(spark, data_dir)
    return frequencies.find_frequent_words(
        extract_plain_words(site.title_texts, site.stop_words), share
    )


def approx_distinct_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each page's distinct referrer count, which duplicate links cannot inflate.

    Returns ``page_id``, the exact ``cnt`` of links and the ``estimate``, with a standard error
    under 1%.
    """
    return distinct.estimate_distinct_referrers(SiteTables(spark, data_dir).crawl)


def approx_league_in_degree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Count-Min sketch of the links and use it to estimate the league members' in-degrees.

    The sketch can be reused for any league. Returns ``page_id``, the ``estimate`` and the ``total``
    link count. Estimates never undercount, and rarely overcount by more than ``total / 100_000``.
    """
    site = SiteTables(spark, data_dir)
    sketch = write_table(frequencies.build_count_min_sketch(site.crawl), output)
    return frequencies.estimate_in_degree(sketch, site.league)


def approx_in_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate in-degree percentiles per league, with a relative rank error of at most 1/10,000.

    Members with no incoming links count as 0. Returns ``league_id``, ``members``, ``p50``, ``p90``
    and ``p99``.
    """
    quantiles = percentile_approx(
        "cnt", [percent / 100 for percent in _PERCENTILES], 10_000
    )
    quantile_cols = [
        col("values")[i].alias(f"p{p}") for i, p in enumerate(_PERCENTILES)
    ]
    return (
        SiteTables(spark, data_dir)
        .member_counts.groupBy("league_id")
        .agg(count("*").alias("members"), quantiles.alias("values"))
        .select("league_id", "members", *quantile_cols)
    )


def approx_page_reach(spark: SparkSession, data_dir: str, clicks: int = 3) -> DataFrame:
    """Estimate how many pages can reach each page within ``clicks`` hops.

    Returns ``page_id`` and the ``estimate``, which includes the page itself and has a standard
    error of about 3%.
    """
    return distinct.reach(SiteTables(spark, data_dir).crawl, clicks).toDF(
        "page_id", "estimate"
    )


def approx_referrer_overlap(
    spark: SparkSession, data_dir: str, n: int = 20
) -> DataFrame:
    """Estimate the pairwise Jaccard similarity of the referrers of the ``n`` most linked pages.

    Returns ``page_a``, ``page_b`` (the larger id) and ``overlap``, the size of the intersection of
    their referrer sets divided by the size of the union.
    """
    return distinct.estimate_referrer_overlap(SiteTables(spark, data_dir).crawl, n)
