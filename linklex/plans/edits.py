"""Reports that apply subsequent page edits to the link dump."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, sort_array

from linklex.functions.text import join_ids
from linklex.operators.intervals import build_link_intervals
from linklex.operators.links import find_invalid_link_lines, format_target_lists
from linklex.operators.ranking import require_positive
from linklex.operators.reverts import find_reverts
from linklex.operators.skew import join_lookup
from linklex.plans.site import SiteTables
from linklex.scratch import materialize, new_scratch_path
from linklex.session import small_tasks
from linklex.sources.tables import write_table
from linklex.stores.keyed_table import batch_checksum
from linklex.stores.pages import PageStore, open_in_degree_table


def _split_into_batches(
    updates: DataFrame, batches: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split the updates into batches by ``update_id`` range.

    Batch ids include a checksum of the update ids, so they repeat only for the same updates.
    """
    require_positive(batches=batches)
    update_id = col("update_id")
    id_stats = updates.agg(
        F.min(update_id), F.max(update_id), batch_checksum(update_id)
    )
    min_id, max_id, checksum = id_stats.first()
    if checksum is None:
        return
    range_size = (max_id - min_id) // batches + 1
    for low in range(min_id, max_id + 1, range_size):
        high = min(low + range_size - 1, max_id)
        yield f"updates_{checksum}_{low}_{high}", updates.filter(
            update_id.between(low, high)
        )


def _load_dump(site: SiteTables, output: str) -> PageStore:
    page_store = PageStore(site.spark, f"{output}/pages")
    page_store.load(site.adjacency)
    write_table(
        find_invalid_link_lines(site.table("link_lines"), "line"), f"{output}/rejected"
    )
    return page_store


def apply_page_updates(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge page inserts, updates and deletes into the stored dump and return each page's targets.

    Writes the ``pages`` table and the ``rejected`` lines under ``output``. Reruns with the same
    ``output`` are idempotent and merge only unapplied batches, even after an interruption. The dump
    is identified by its content: if it has changed, ``ValueError`` is raised before any write.

    Each page takes its latest edit, ordered by ``edited_at`` and then ``update_id``. Returns
    ``src``, its ascending ``targets`` and that edit's ``update_id`` (null for an unedited page).
    """
    site = SiteTables(spark, data_dir)
    page_store = _load_dump(site, output or new_scratch_path(spark))
    for batch_id, updates in _split_into_batches(site.table("page_updates"), batches):
        page_store.apply(batch_id, updates)

    # Only sources with multiple lines in the dump need their targets aggregated.
    line_counts = page_store.table.as_of(page_store.dump_batch).groupBy("src").count()
    multiline_sources = materialize(line_counts.filter(col("count") > 1).select("src"))
    current = page_store.read()
    multiline_rows = materialize(
        join_lookup(current, multiline_sources, "src", "left_semi")
    )
    edges = multiline_rows.withColumn("dst", explode_outer("dsts")).drop("dsts")
    return (
        join_lookup(current, multiline_sources, "src", "left_anti")
        .select("src", join_ids(sort_array("dsts")).alias("targets"), "update_id")
        .unionByName(format_target_lists(edges))
    )


def refresh_in_degree(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 1
) -> DataFrame:
    """Incrementally update the dump's stored in-degrees from the edits and return the changes.

    Writes the ``in_degree`` and ``pages`` tables and the ``rejected`` lines under ``output``. As in
    :func:`apply_page_updates`, a rerun merges only unapplied batches and fails if the dump changed.

    Returns ``page_id``, ``old_cnt`` and ``new_cnt`` for pages whose count changed.
    """
    site = SiteTables(spark, data_dir)
    output = output or new_scratch_path(spark)
    with small_tasks(site.table("link_lines")), small_tasks(site.table("page_updates")):
        page_store = _load_dump(site, output)
        degree_table = open_in_degree_table(spark, f"{output}/in_degree")
        page_store.refresh_in_degree(degree_table)
        for batch_id, updates in _split_into_batches(
            site.table("page_updates"), batches
        ):
            page_store.apply(batch_id, updates)
            page_store.refresh_in_degree(degree_table)

        old_counts = degree_table.as_of(page_store.dump_batch).select(
            "page_id", col("cnt").alias("old_cnt")
        )
        new_counts = degree_table.read().select("page_id", col("cnt").alias("new_cnt"))
        joined = old_counts.join(new_counts, "page_id", "full").fillna(
            0, ["old_cnt", "new_cnt"]
        )
        return materialize(joined.filter(col("old_cnt") != col("new_cnt")))


def link_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each link's validity intervals (SCD Type 2) for point-in-time queries on the graph.

    Returns ``src``, ``dst``, a 1-based ``period_no`` and the edit timestamps ``valid_from`` (null
    for a link from the dump) and ``valid_to`` (null while the link exists). If a page has several
    edits with the same timestamp, only the last is used.
    """
    site = SiteTables(spark, data_dir)
    return write_table(
        build_link_intervals(site.adjacency, site.table("page_updates")), output
    )


def edit_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify edits that revert a page to an earlier version, and the edits they undo.

    Useful for detecting link spam and edit wars. Returns each edit's ``update_id``, ``src``,
    ``version_no`` (the dump is version 0), ``restores`` (the version it reverts to) and
    ``undone_by`` (the first version that undoes it). Versions are compared as sets of targets.
    """
    site = SiteTables(spark, data_dir)
    return find_reverts(site.adjacency, site.table("page_updates"))
