"""Parallel greedy set cover: select a small set of sources that link to every linked page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64

from linklex.operators.skew import join_skewed
from linklex.scratch import Checkpoint, CheckpointedUnion, materialize


def greedy_set_cover(links: DataFrame, percent: int = 60) -> DataFrame:
    """Select one link per ``dst`` from distinct ``src``, ``dst`` links, using few distinct sources.

    Sources that are the only referrer of a page are required, so they are selected first. In each
    later round, every uncovered page votes for its referrer with the most uncovered targets, and
    all sources that win at least ``percent`` of their targets are selected together. A value of 100
    gives the standard greedy algorithm; lower values need fewer rounds but a few more sources. Each
    round drops the links to covered pages, which removes a large share of the remaining links.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    checkpoint = Checkpoint()
    links = checkpoint.save(links.select("src", "dst"), left=count("*"))
    cover = CheckpointedUnion(materialize(links.limit(0)))
    pages = links.groupBy("dst").agg(
        count("*").alias("referrers"), F.max("src").alias("src")
    )
    selected = pages.filter(col("referrers") == 1).select("src").distinct()
    while checkpoint.metrics["left"]:
        covered = materialize(
            join_skewed(
                links, selected.withColumn("taken", col("src")), ["src"], "left"
            )
            .groupBy("dst")
            .agg(F.max("taken").alias("taken"), count("*").alias("referrers"))
            .dropna()
        )
        cover.add(covered.withColumnRenamed("taken", "src"))
        joined = join_skewed(links, covered, ["dst"], "left", size="referrers")
        uncovered = joined.filter(col("taken").isNull()).select("src", "dst")
        links = checkpoint.save(uncovered, left=count("*"))
        selected = _select_best_sources(links, percent)
    return cover.rows


def _select_best_sources(links: DataFrame, percent: int) -> DataFrame:
    gains = links.groupBy("src").agg(count("*").alias("gain"))
    # Break ties by hash so that a long chain of equal-gain sources is not selected one per round.
    return (
        join_skewed(links, gains, ["src"], size="gain")
        .groupBy("dst")
        .agg(F.max(struct("gain", xxhash64("src"), "src")).alias("vote"))
        .groupBy("vote.src", "vote.gain")
        .count()
        .filter(100 * col("count") >= percent * col("gain"))
        .select("src")
    )
