"""Intermediate results of the core jobs, one per operator.

Useful for debugging unexpected counts and as starting points for other analyses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from linklex.functions.lexicon import COMMON_WORDS
from linklex.jobs.words import title_count
from linklex.operators import counts, links, ranking, sampling, tokens
from linklex.plans.site import SiteTables


def _read_title_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return SiteTables(spark, data_dir).titles.select(
        "line_no", col("title").alias("text")
    )


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each title on whitespace."""
    return tokens.tokenize_whitespace(_read_title_lines(spark, data_dir))


def tokenize_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each title on the built-in delimiters."""
    return tokens.tokenize_delimiters(_read_title_lines(spark, data_dir))


def tokenize_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each title with the strict tokenizer, which also splits on digits."""
    return tokens.tokenize_regex(_read_title_lines(spark, data_dir))


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title tokens, trimmed and lowercased."""
    return tokens.normalize_tokens(tokenize_delimiters(spark, data_dir))


def drop_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title words that are not in the built-in English stop word list."""
    return tokens.drop_stop_words(normalize_tokens(spark, data_dir))


def drop_stop_words_cased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title tokens in their original case, dropping ``COMMON_WORDS`` in any case."""
    return tokens.drop_stop_words_cased(
        tokenize_delimiters(spark, data_dir), COMMON_WORDS
    )


def exclude_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title words that are not in the site's stop word table."""
    return tokens.exclude_words(
        normalize_tokens(spark, data_dir), SiteTables(spark, data_dir).stop_words
    )


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all title words, including stop words."""
    return tokens.count_tokens(normalize_tokens(spark, data_dir))


def top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` title words, including stop words."""
    return ranking.top_n(count_tokens(spark, data_dir), "word", n)


def sort_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title word counts sorted by descending frequency."""
    site = SiteTables(spark, data_dir)
    return ranking.sort_by_frequency(title_count(site.title_texts, site.stop_words))


def count_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics over all title word counts, not just the top N."""
    site = SiteTables(spark, data_dir)
    return counts.count_statistics(title_count(site.title_texts, site.stop_words))


def explode_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one edge per target listed in the dump."""
    return links.explode_links(SiteTables(spark, data_dir).adjacency)


def page_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of a page in the dump, flagged as source or target."""
    return links.page_mentions(SiteTables(spark, data_dir).adjacency)


def filter_unlinked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages in the dump that have no incoming links."""
    return links.filter_unlinked(
        links.in_degree_all(SiteTables(spark, data_dir).adjacency)
    )


def league_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges in the dump whose target is a league member."""
    site = SiteTables(spark, data_dir)
    return links.league_links(site.dump_edges, site.league)


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree of every linked page in the crawl."""
    return links.in_degree(SiteTables(spark, data_dir).crawl)


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl's link counts sorted by ``page_id`` within partitions, ready to write."""
    return ranking.sort_by_key(in_degree(spark, data_dir), "page_id")


def rank_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every linked page in the crawl by in-degree."""
    return ranking.rank_by_count(in_degree(spark, data_dir))


def sample_positions(spark: SparkSession, data_dir: str, seed: str = "42") -> DataFrame:
    """Return the positions of a bootstrap sample of the titles, with as many draws as lines."""
    n_lines = SiteTables(spark, data_dir).titles.count()
    return sampling.sample_positions(spark, seed, n_lines, n_lines)


def take_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title lines sampled by any user, weighted by their total number of draws."""
    draws = SiteTables(spark, data_dir).table("drawn_lines")
    sample = draws.groupBy("line_no").agg(count("*").alias("weight"))
    return sampling.take_rows(_read_title_lines(spark, data_dir), sample)
