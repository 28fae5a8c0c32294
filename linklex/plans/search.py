"""Search reports that map title words to pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    max_by,
    sort_array,
    struct,
)

from linklex.functions.text import join_ids
from linklex.graph.views import distinct_links
from linklex.operators.links import compute_degrees, in_degree
from linklex.operators.mentions import find_mentions
from linklex.operators.numbering import running_totals
from linklex.operators.ranking import limit_per_group
from linklex.operators.skew import join_skewed
from linklex.operators.titles import (
    get_latest_titles,
    explode_distinct_title_words,
    explode_title_words,
)
from linklex.operators.tokens import build_word_arrays
from linklex.plans.site import SiteTables
from linklex.scratch import materialize
from linklex.sources.tables import write_table


def title_inverted_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    block_size: int = 1000,
) -> DataFrame:
    """Write an inverted index from words to sorted page ids, covering current and past titles.

    Returns ``word``, the 0-based ``block_no``, ``n_pages`` and ``page_ids`` as a string. Posting
    lists are split into blocks to bound the row size for common words.
    """
    site = SiteTables(spark, data_dir)
    titles = site.titles.select("page_id", "title").dropna()
    postings = explode_title_words(titles, site.stop_words).distinct()
    block_no = call_function("div", col("place") - 1, lit(block_size))
    index = (
        running_totals(postings, ["page_id"], ["word"], place=lit(1))
        .groupBy("word", block_no.alias("block_no"))
        .agg(
            count("*").cast("int").alias("n_pages"),
            join_ids(sort_array(collect_list("page_id"))).alias("page_ids"),
        )
    )
    return write_table(index, output)


def _get_words_with_link_counts(site: SiteTables) -> DataFrame:
    """Return one row per page and current title word, with its crawl in-degree as ``cnt``."""
    pages = get_latest_titles(site.titles).join(
        in_degree(site.crawl), "page_id", "left"
    )
    return explode_distinct_title_words(pages.fillna(0, ["cnt"]), site.stop_words)


def word_link_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages, unlinked pages and total incoming links for each title word.

    Only current titles are counted, each once per word. Returns ``word``, ``n_pages``, ``unlinked``
    and ``in_links``.
    """
    return (
        _get_words_with_link_counts(SiteTables(spark, data_dir))
        .groupBy("word")
        .agg(
            count("*").alias("n_pages"),
            count_if(col("cnt") == 0).alias("unlinked"),
            F.sum("cnt").alias("in_links"),
        )
    )


def best_pages_per_word(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each word, return the top ``n`` pages by in-degree whose title contains it.

    Returns ``word``, ``page_id``, the link count ``cnt`` and the 1-based ``pos``. Ties are broken
    by descending page id. Unlinked pages are included.
    """
    words = _get_words_with_link_counts(SiteTables(spark, data_dir)).select(
        "word", "page_id", "cnt"
    )
    return limit_per_group(words, ["word"], [desc("cnt"), desc("page_id")], n)


def orphan_link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a page that could link to each orphan page in the crawl.

    Picks the page with the highest in-degree among those sharing the orphan's rarest title word.

    Returns ``page_id``, the shared ``word`` and ``suggested_id``; the last two are null if no
    linked page shares a word with the orphan.
    """
    site = SiteTables(spark, data_dir)
    pages = materialize(compute_degrees(site.crawl).select("page_id", "in_links"))
    page_titles = pages.join(get_latest_titles(site.titles), "page_id")
    words = materialize(explode_distinct_title_words(page_titles, site.stop_words))
    is_orphan = col("in_links") == 0

    candidates = (
        words.filter(~is_orphan)
        .groupBy("word")
        .agg(
            count("*").alias("pages"),
            max_by("page_id", struct("in_links", "page_id")).alias("suggested_id"),
        )
    )
    best_candidates = (
        join_skewed(words.filter(is_orphan), candidates, ["word"])
        .groupBy("page_id")
        .agg(F.min(struct("pages", "word", "suggested_id")).alias("choice"))
    )
    suggestions = pages.filter(is_orphan).join(best_candidates, "page_id", "left")
    return suggestions.select("page_id", "choice.word", "choice.suggested_id")


def title_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose title contains another page's full title, and flag those that link to it.

    Titles are compared as word sequences without stop words. A title shared by several pages is
    ambiguous and never matched as a target. Returns ``src``, ``dst``, the 1-based word ``pos`` of
    the first mention, its length ``n_words``, and ``linked`` (whether the crawl has that link).
    """
    site = SiteTables(spark, data_dir)
    title_words = build_word_arrays(
        get_latest_titles(site.titles), "page_id", site.stop_words, "title"
    )
    links = distinct_links(site.crawl).withColumn("linked", lit(True))
    return (
        find_mentions(title_words)
        .join(links, ["src", "dst"], "left")
        .fillna(False, ["linked"])
    )
