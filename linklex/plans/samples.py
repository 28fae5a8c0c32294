"""Reports on samples of the title lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, row_number

from linklex.functions.text import normalize
from linklex.jobs.words import top_weighted_words
from linklex.operators.numbering import number_rows
from linklex.operators.ranking import limit_per_group, frequency_order
from linklex.operators.sampling import sample_positions, take_rows
from linklex.operators.skew import join_skewed
from linklex.operators.tokens import count_tokens, extract_strict_words
from linklex.plans.site import SiteTables
from linklex.scratch import materialize, new_scratch_path
from linklex.sources.text import write_keys


def sample_titles(titles: DataFrame, seed: str, draws: int) -> DataFrame:
    """Sample title rows, adding their 0-based ``position`` in ``line_no`` order and ``weight``.

    Only the line numbers are sorted; titles are joined back to the sampled rows afterwards.
    """
    positions = number_rows(titles.select("line_no"), ["line_no"], "position")
    sample = sample_positions(titles.sparkSession, seed, draws, titles.count())
    sampled_titles = take_rows(positions, sample, "position").join(titles, "line_no")
    return sampled_titles.select("position", "line_no", "title", "weight")


def sample_lines(
    spark: SparkSession, data_dir: str, seed: str = "42", lines_per_draw: int = 5
) -> DataFrame:
    """Sample titles deterministically with replacement, one draw per ``lines_per_draw`` lines.

    Returns each sampled row's 0-based ``position``, ``line_no``, ``title`` and ``weight`` (the
    number of times it was drawn). The number of draws is rounded up.
    """
    titles = SiteTables(spark, data_dir).titles
    return sample_titles(titles, seed, -(-titles.count() // lines_per_draw))


def sampled_top_words(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: str = "42",
    draws: int = 10_000,
    n: int = 20,
) -> DataFrame:
    """Find the top ``n`` words in a seeded sample of titles and write them to ``output``.

    Uses the strict tokenizer. Returns ``word``, its ``cnt`` in the sample and the 1-based ``pos``
    in frequency order. A line that is drawn twice counts twice.
    """
    site = SiteTables(spark, data_dir)
    sample = sample_titles(site.titles, seed, draws).withColumnRenamed("title", "text")
    pos = row_number().over(Window.orderBy(*frequency_order()))
    top_words = materialize(
        top_weighted_words(sample, site.stop_words, n).withColumn("pos", pos)
    )
    write_keys(
        top_words.coalesce(1).orderBy("pos").select("word"),
        output or new_scratch_path(spark),
    )
    return top_words


def replay_drawn_samples(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` words in each user's sampled title lines, using the strict tokenizer.

    User names are trimmed and lowercased. Returns ``user_name``, ``word``, ``cnt`` and the 1-based
    ``pos`` in frequency order.
    """
    site = SiteTables(spark, data_dir)
    draws = (
        site.table("drawn_lines")
        .dropna()
        .groupBy(normalize("user_name").alias("user_name"), "line_no")
        .agg(count("*").alias("weight"))
    )
    sample = join_skewed(draws, site.titles.select("line_no", "title"), ["line_no"])
    counts = count_tokens(
        extract_strict_words(sample, site.stop_words, "title"), "weight", ["user_name"]
    )
    return limit_per_group(counts, ["user_name"], frequency_order(), n)
