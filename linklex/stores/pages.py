"""Storage for the current version of each page, with incrementally maintained in-degree counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linklex.operators.links import explode_links
from linklex.operators.ranking import limit_per_group
from linklex.operators.skew import join_lookup
from linklex.sources.tables import SCHEMAS
from linklex.stores.keyed_table import KeyedTable, RunningTotals, batch_checksum

IN_DEGREE_SCHEMA = "page_id bigint, cnt bigint, referrers bigint"

_DUMP_PREFIX = "dump_"

# Pages are hash-bucketed by id into this many slots, so a small batch reads only a few slots.
_NUM_SLOTS = 1 << 16


def open_in_degree_table(spark: SparkSession, path: str) -> RunningTotals:
    """Open the table of incoming link and referrer counts for each linked page."""
    aggregations = {"cnt": F.sum("cnt"), "referrers": F.sum("referrers")}
    is_zero = (col("cnt") == 0) & (col("referrers") == 0)
    return RunningTotals(
        spark, path, IN_DEGREE_SCHEMA, ["page_id"], aggregations, is_zero
    )


def updated_targets() -> Column:
    """Return a page's non-null link targets after an update, or an empty array if it is removed."""
    return coalesce(when(~col("removed"), array_compact("dsts")), array())


def _add_slot_column(pages: DataFrame) -> DataFrame:
    return pages.withColumn("slot", pmod(xxhash64("src"), lit(_NUM_SLOTS)))


class _PageTable(KeyedTable):
    """A keyed table that tolerates skew on ``src``, since a dump may repeat the same source."""

    def _sift(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        # The slot is derived from src, so src alone is a sufficient join key.
        return join_lookup(df, keys.select("src"), "src", how)


class PageStore:
    """Stores the current outgoing links of every page.

    A deleted page keeps a tombstone row, so that a late-arriving older edit cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{SCHEMAS['page_updates']}, slot bigint"
        self.table = _PageTable(spark, path, schema, ["slot", "src"], cluster="slot")

    @property
    def dump_batch(self) -> str | None:
        """The batch name of the loaded dump, if any. It includes the dump's content checksum."""
        return next(
            (name for name in self.table.batches if name.startswith(_DUMP_PREFIX)), None
        )

    def load(self, adjacency: DataFrame) -> None:
        """Load the initial dump, which is treated as older than any edit.

        Reloading the same lines, in any order, is a no-op. Loading a different dump raises
        ``ValueError``, since there is no way to tell which merged edits it already contains.
        Loading the first dump after an edit also raises ``ValueError``.
        """
        (checksum,) = adjacency.agg(batch_checksum("src", sort_array("dsts"))).first()
        batch = f"{_DUMP_PREFIX}{checksum or 0}"
        if self.dump_batch not in (None, batch):
            raise ValueError(
                "the stored pages come from another dump; give this one a new output"
            )
        if self.table.batches and not self.dump_batch:
            raise ValueError("a dump can only be loaded before the first edit")
        defaults = {
            "removed": lit(False),
            "edited_at": lit(None),
            "update_id": lit(None),
        }
        self.table.merge(batch, _add_slot_column(adjacency).withColumns(defaults))

    def apply(self, batch: str, updates: DataFrame) -> None:
        """Upsert each page's latest update if it is strictly newer than the stored version."""
        version = struct("edited_at", "update_id")
        updates = _add_slot_column(updates)
        latest = limit_per_group(
            updates, ["src"], [desc("edited_at"), desc("update_id")], 1
        )
        stored_versions = (
            self.table.read(matching=updates.select("slot", "src").distinct())
            .filter(col("update_id").isNotNull())
            .select("src", version.alias("stored_version"))
        )
        upserts = latest.join(stored_versions, "src", "left").filter(
            col("stored_version").isNull() | (version > col("stored_version"))
        )
        self.table.merge(batch, upserts.withColumn("dsts", updated_targets()))

    def read(self) -> DataFrame:
        """Return the adjacency table, with the ``update_id`` of each edited page."""
        return (
            self.table.read().filter(~col("removed")).select("src", "dsts", "update_id")
        )

    def refresh_in_degree(self, counts: RunningTotals) -> None:
        """Apply every batch that is missing from ``counts``, for example after an interrupted run.

        Only changed pages are processed: their old links are subtracted and their new links are
        added. A page whose counts drop to zero is deleted from ``counts``.
        """
        applied_batches = set(counts.batches)
        for batch in self.table.batches:
            if batch not in applied_batches:
                old_df, new_df = self.table.changes(batch)
                retractions = old_df.withColumn("is_new", lit(False))
                versions = retractions.union(new_df.withColumn("is_new", lit(True)))
                counts.add(batch, compute_link_deltas(versions))


def compute_link_deltas(versions: DataFrame) -> DataFrame:
    """Compute the target's ``cnt`` and ``referrers`` deltas for each changed source-target pair.

    ``versions`` holds adjacency rows, with ``is_new`` true for new rows and false for replaced ones.
    """
    old_count = count_if(~col("is_new"))
    new_count = count_if("is_new")
    return (
        explode_links(versions)
        .groupBy("src", col("dst").alias("page_id"))
        .agg(
            (new_count - old_count).alias("cnt"),
            ((new_count > 0).cast("int") - (old_count > 0).cast("int")).alias(
                "referrers"
            ),
        )
        .filter(col("cnt") != 0)
    )
