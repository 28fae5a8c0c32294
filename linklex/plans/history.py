"""Reports on the counts saved by previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit

from linklex.functions.records import parse_id
from linklex.jobs.words import title_count
from linklex.operators.counts import (
    sum_counts,
    find_invalid_count_lines,
    parse_counts,
    summarize_counts,
)
from linklex.operators.ranking import rank_by_count
from linklex.plans.site import SiteTables
from linklex.scratch import new_scratch_path
from linklex.sources.tables import write_table
from linklex.stores.keyed_table import KeyedTable, RunningTotals, batch_checksum


def saved_count_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute integer summary statistics per saved run and kind, for comparing runs.

    Counts are summed by key first. Returns ``run_no``, ``kind``, ``n_keys``, ``mean_cnt``,
    ``sum_cnt``, ``min_cnt``, ``max_cnt`` and ``var_cnt``.
    """
    counts = parse_counts(SiteTables(spark, data_dir).table("saved_counts"), "line")
    totals = sum_counts(counts, "run_no", "kind", "key")
    return summarize_counts(totals, ["run_no", "kind"]).drop("n_zeros")


def league_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the league's members in each saved run and include each member's previous rank.

    Returns ``run_no``, ``page_id``, ``cnt``, ``rank`` and ``prev_rank``, which is null for the
    first run in which the member has an incoming link.
    """
    site = SiteTables(spark, data_dir)
    lines = site.table("saved_counts").filter(col("kind") == "page")
    counts = parse_counts(lines, "line").withColumn("page_id", parse_id(col("key")))
    totals = sum_counts(counts, "run_no", "page_id").join(
        site.league, "page_id", "left_semi"
    )
    ranks = rank_by_count(totals.filter(col("cnt") > 0), ["run_no"])
    prev_rank = lag("rank").over(Window.partitionBy("page_id").orderBy("run_no"))
    return ranks.select(
        "run_no", "page_id", "cnt", "rank", prev_rank.alias("prev_rank")
    )


def merge_saved_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge each saved run, then the title word counts, into a word totals table.

    ``output`` holds the ``totals`` and ``titles`` tables and the ``rejected`` lines. Rerunning with
    the same ``output`` merges only new runs and unseen title rows, whether or not the input also
    contains previously merged rows. Merged runs are immutable: if a run's content has changed,
    ``ValueError`` is raised before anything is merged.
    """
    site = SiteTables(spark, data_dir)
    output = output or new_scratch_path(spark)
    schema = "word string, saved_cnt bigint, new_cnt bigint, cnt bigint"
    aggregations = {name: F.sum(name) for name in ("saved_cnt", "new_cnt", "cnt")}
    totals = RunningTotals(spark, f"{output}/totals", schema, ["word"], aggregations)
    cnt, zero = col("cnt"), lit(0)

    lines = site.table("saved_counts").filter(col("kind") == "word")
    saved_counts = parse_counts(lines, "line").withColumnRenamed("key", "word")
    runs = sorted(
        saved_counts.groupBy("run_no").agg(batch_checksum("word", "cnt")).collect()
    )
    merged_checksums = dict(batch_id.split("_") for batch_id in totals.batches)
    for run_no, checksum in runs:
        if merged_checksums.get(f"run-{run_no}", str(checksum)) != str(checksum):
            raise ValueError(f"run {run_no} was merged before, with other counts")

    write_table(find_invalid_count_lines(lines, "line"), f"{output}/rejected")
    for run_no, checksum in runs:
        run_counts = saved_counts.filter(col("run_no") == run_no)
        totals.add(
            f"run-{run_no}_{checksum}",
            run_counts.withColumns({"saved_cnt": cnt, "new_cnt": zero}),
        )
    titles = _upsert_titles(site, f"{output}/titles")
    for batch_id in titles.batches:
        if batch_id not in totals.batches:
            new_counts = title_count(
                titles.added(batch_id).select("text"), site.stop_words
            )
            totals.add(
                batch_id, new_counts.withColumns({"saved_cnt": zero, "new_cnt": cnt})
            )
    return totals.read()


def _upsert_titles(site: SiteTables, path: str) -> KeyedTable:
    """Merge the site's unseen title rows into the table at ``path`` as one batch and return it."""
    table = KeyedTable(
        site.spark, path, "line_no bigint, text string", ["line_no", "text"]
    )
    incoming = site.titles.select("line_no", col("title").alias("text")).dropna()
    checksum, min_line_no = incoming.agg(
        batch_checksum("line_no", "text"), F.min("line_no")
    ).first()
    if checksum is not None:
        existing = table.read(where=col("line_no") >= min_line_no)
        table.merge(
            f"titles_{checksum}", incoming.join(existing, incoming.columns, "left_anti")
        )
    return table
