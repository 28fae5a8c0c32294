"""Live tables built from streams of link events, dump lines and page edits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property
from typing import Self

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    when,
)

from linklex.functions.times import DAY, micros, period_number
from linklex.operators.intervals import count_events_in_window, merge_intervals
from linklex.operators.links import (
    in_degree,
    find_invalid_link_lines,
    league_links,
    page_mentions,
    parse_adjacency,
)
from linklex.operators.ranking import rank_by_count
from linklex.scratch import materialize
from linklex.session import small_tasks
from linklex.stores.keyed_table import DeferredTotals, KeyedTable, RunningTotals
from linklex.stores.pages import (
    IN_DEGREE_SCHEMA,
    open_in_degree_table,
    compute_link_deltas,
)
from linklex.streaming.live_table import LiveTable, StreamingTopN
from linklex.streaming.versions import NUM_SLOTS, stream_version_changes


def _to_link_events(links: DataFrame) -> DataFrame:
    return links.select(col("dst").alias("page_id"), "seen_at").dropna()


def _to_intervals(events: DataFrame) -> DataFrame:
    columns = {"first_seen": col("seen_at"), "last_seen": col("seen_at"), "cnt": lit(1)}
    return events.withColumns(columns).drop("seen_at")


def _add_day_column(df: DataFrame, timestamp_col: str = "seen_at") -> DataFrame:
    return df.withColumn("day", period_number(timestamp_col, DAY))


class SlidingTopLinks(StreamingTopN):
    """The most frequent link targets in 24-hour windows that slide every six hours, in UTC."""

    FEEDS = ("crawl_links",)
    SCHEMA = "window_start timestamp, page_id bigint, cnt bigint, pos int"
    KEY = ("window_start",)
    ITEM = "page_id"
    SLIDE = timedelta(hours=6)
    SLIDES_PER_WINDOW = 4

    # Each event falls into several consecutive windows. Packing their counts into one state row
    # costs about one state store lookup per event instead of one per window.
    _WINDOWS_PER_ROW = 16

    def follow(self, links: DataFrame) -> Self:
        """Start consuming a stream of link events."""
        last_window = period_number("seen_at", self.SLIDE)
        windows = array(
            *[last_window - offset for offset in range(self.SLIDES_PER_WINDOW)]
        )
        slot = pmod("window", lit(self._WINDOWS_PER_ROW))
        slot_counts = array(
            *[count_if(slot == i) for i in range(self._WINDOWS_PER_ROW)]
        )
        start = timestamp_micros(
            (col("first_window") + col("slot")) * micros(self.SLIDE)
        )
        counts = (
            _to_link_events(links)
            .withColumn("window", explode(windows))
            .groupBy("page_id", (col("window") - slot).alias("first_window"))
            .agg(slot_counts.alias("slots"))
            .select("page_id", "first_window", posexplode("slots").alias("slot", "cnt"))
            .filter(col("cnt") > 0)
        )
        return self._follow(
            counts.select(start.alias("window_start"), "page_id", "cnt")
        )


class LeagueRanks(LiveTable):
    """League pages ranked by in-degree. Fully overwritten, since one link can change many ranks."""

    FEEDS = ("crawl_links",)
    FIXED = ("league",)
    SCHEMA = "page_id bigint, cnt bigint, rank bigint"
    KEY = ("page_id",)

    def follow(self, links: DataFrame, league: DataFrame) -> Self:
        """Start consuming a stream of link events, filtered by a static league table."""
        return self._follow(in_degree(league_links(links, league)), "complete")

    def _merge(self, batch: str, batch_df: DataFrame) -> None:
        self._table.replace(batch, rank_by_count(materialize(batch_df)))


class OrphanPages(LiveTable):
    """Source pages with no incoming links so far, each with its first line number.

    Invalid lines are appended to the Parquet table ``rejected`` in the same folder.
    """

    FEEDS = ("link_lines",)
    SCHEMA = "page_id bigint, first_line_no bigint"
    KEY = ("page_id",)

    def follow(self, lines: DataFrame) -> Self:
        """Start consuming a stream of dump lines."""
        is_link = col("is_link") == 1
        pages = (
            page_mentions(parse_adjacency(lines, "line"))
            .groupBy("page_id")
            .agg(
                F.min(when(~is_link, col("line_no"))).alias("first_line_no"),
                bool_or(is_link).alias("is_linked"),
            )
        )
        self._follow(pages)
        rejected_writer = find_invalid_link_lines(lines, "line").writeStream.format(
            "parquet"
        )
        self._start(
            rejected_writer.option("path", f"{self._folder}/rejected"), "rejected"
        )
        return self

    def _merge(self, batch: str, batch_df: DataFrame) -> None:
        sources = batch_df.filter(col("first_line_no").isNotNull())
        self._table.merge(batch, sources, delete=col("is_linked"))


class DistinctLinks(LiveTable):
    """Each source-target pair with its first and last event time and its distinct event count.

    Events are stored in a separate table, so duplicates are detected no matter how late they
    arrive. A batch reads only the matching days of that table and never reads the pairs table.
    """

    FEEDS = ("crawl_links",)
    SCHEMA = "src bigint, dst bigint, first_seen timestamp, last_seen timestamp, sightings bigint"
    KEY = ("src", "dst")

    def follow(self, links: DataFrame) -> Self:
        """Start consuming a stream of link events."""
        return self._follow(links.filter(col("dst").isNotNull()))

    @cached_property
    def _sightings(self) -> KeyedTable:
        schema = "src bigint, dst bigint, seen_at timestamp, day bigint"
        key = ["src", "dst", "seen_at", "day"]
        return KeyedTable(
            self._spark, f"{self._folder}/sightings", schema, key, cluster="day"
        )

    def _helpers(self) -> Sequence[KeyedTable]:
        return [self._sightings]

    def _open(self) -> RunningTotals:
        aggs = {
            "first_seen": F.min("first_seen"),
            "last_seen": F.max("last_seen"),
            "sightings": F.sum("sightings"),
        }
        return DeferredTotals(
            self._spark, f"{self._folder}/table", self.SCHEMA, self.KEY, aggs
        )

    def _merge(self, batch: str, batch_df: DataFrame) -> None:
        events = batch_df.dropna()
        days = materialize(_add_day_column(events).select("day").distinct())
        stored_events = self._sightings.read(matching=days).select(
            *events.columns, lit(True)
        )
        # Deduplicate within the batch and against stored events in a single shuffle.
        new_events = (
            events.withColumn("is_known", lit(False))
            .union(stored_events)
            .groupBy(*events.columns)
            .agg(bool_or("is_known").alias("is_known"))
            .filter(~col("is_known"))
        )
        self._sightings.merge(batch, _add_day_column(new_events))

        inserted_events = self._sightings.added(batch)
        null_time_events = _add_day_column(batch_df.filter(col("seen_at").isNull()))
        deltas = inserted_events.unionByName(null_time_events).withColumns(
            {
                "first_seen": col("seen_at"),
                "last_seen": col("seen_at"),
                "sightings": col("seen_at").isNotNull().cast("bigint"),
            }
        )
        self._table.add(batch, deltas.sortWithinPartitions("src", "dst"))


class LiveInDegree(LiveTable):
    """Incoming link and referrer counts from a stream of page edits, starting from an empty graph.

    A batch looks up only the state slots (hash buckets) of the edited pages and appends deltas to
    the counts, without reading any stored table. Each slot is rewritten in full, so increase
    ``STATE_SLOTS`` before the first batch if a slot would hold many thousands of pages.
    """

    FEEDS = ("page_updates",)
    SCHEMA = IN_DEGREE_SCHEMA
    KEY = ("page_id",)
    STATE_SLOTS = NUM_SLOTS

    def follow(self, updates: DataFrame) -> Self:
        """Start consuming a stream of page updates."""
        return self._follow(stream_version_changes(updates, self.STATE_SLOTS))

    def _open(self) -> RunningTotals:
        return open_in_degree_table(self._spark, f"{self._folder}/table")

    def _merge(self, batch: str, batch_df: DataFrame) -> None:
        self._table.add(batch, compute_link_deltas(batch_df))


class LinkBursts(LiveTable):
    """Session windows of at least five link events to a page, with no gap over 30 minutes.

    Smaller sessions are stored too, since new or late events may extend or merge them. A batch
    skips sessions that ended on a day too early to overlap its events, rewrites only the sessions
    near those events, and deletes sessions that were merged into another.
    """

    FEEDS = ("crawl_links",)
    SCHEMA = "page_id bigint, first_seen timestamp, last_seen timestamp, cnt bigint, day bigint"
    KEY = ("page_id", "first_seen")
    CLUSTER = "day"
    MAX_GAP = timedelta(minutes=30)
    MIN_SIGHTINGS = 5

    def follow(self, links: DataFrame) -> Self:
        """Start consuming a stream of link events."""
        return self._follow(_to_link_events(links))

    def read(self) -> DataFrame:
        """Return sessions with at least ``MIN_SIGHTINGS`` events as of the last completed batch."""
        # Sessions only grow and a tombstone has its session's count or 0, so the scan can safely
        # skip all other rows.
        scan_filter = (col("cnt") >= self.MIN_SIGHTINGS) | (col("cnt") == 0)
        return self._open().read(where=scan_filter).drop("day")

    def _merge(self, batch: str, batch_df: DataFrame) -> None:
        with small_tasks(batch_df), small_tasks(batch_df, self._spark):
            self._merge_spells(batch, batch_df)

    def _merge_spells(self, batch: str, events: DataFrame) -> None:
        intervals = _to_intervals(events)
        bounds = intervals.groupBy("page_id").agg(
            (unix_micros(F.min("first_seen")) - micros(self.MAX_GAP)).alias("earliest"),
            (unix_micros(F.max("last_seen")) + micros(self.MAX_GAP)).alias("latest"),
        )
        first_day = (bounds.agg(F.min("earliest")).first()[0] or 0) // micros(DAY)
        overlapping = materialize(
            self._table.read(
                matching=bounds.select("page_id"), where=col("day") >= first_day
            )
            .join(bounds, "page_id")
            .filter(
                "unix_micros(last_seen) >= earliest and unix_micros(first_seen) <= latest"
            )
            .select(*intervals.columns)
        )
        # Input files can be any size, so repartition their rows before aggregating.
        repartitioned = events.repartition("page_id", spark_partition_id())
        merged = merge_intervals(
            overlapping.unionByName(_to_intervals(repartitioned)), self.MAX_GAP
        )
        # Delete all overlapping sessions. If a session's start is unchanged, its new row takes
        # precedence over the delete for the same key.
        deletes = overlapping.withColumn("is_old", lit(True))
        changes = _add_day_column(
            merged.unionByName(deletes, allowMissingColumns=True), "last_seen"
        )
        self._table.merge(batch, changes, delete=col("is_old"))


class EarlyLinks(LiveTable):
    """For each title row, the number of links to its page in the 24 hours after it was seen.

    Either stream may run ahead of the other, so link events are stored as well. A batch recomputes
    counts only for its own titles and for titles within a day of its events.
    """

    FEEDS = ("titles", "crawl_links")
    SCHEMA = (
        "line_no bigint, page_id bigint, cnt bigint, first_link_at timestamp,"
        " seen_at timestamp, day bigint"
    )
    KEY = ("line_no",)
    CLUSTER = "day"

    def follow(self, titles: DataFrame, links: DataFrame) -> Self:
        """Start consuming a stream of titles and a stream of link events."""
        title_events = titles.select("line_no", "page_id", "seen_at").dropna()
        all_events = title_events.unionByName(
            _to_link_events(links), allowMissingColumns=True
        )
        return self._follow(_add_day_column(all_events))

    def read(self) -> DataFrame:
        """Return the counts as of the last completed batch."""
        return super().read().drop("seen_at", "day")

    @cached_property
    def _sightings(self) -> RunningTotals:
        schema = "page_id bigint, day bigint, seen_at timestamp, cnt bigint"
        path = f"{self._folder}/sightings"
        key = ["page_id", "day", "seen_at"]
        return RunningTotals(
            self._spark, path, schema, key, {"cnt": F.sum("cnt")}, cluster="day"
        )

    def _helpers(self) -> Sequence[KeyedTable]:
        return [self._sightings]

    def _merge(self, batch: str, batch_df: DataFrame) -> None:
        # Filters are not pushed down to a micro-batch's files, so without persisting, every use
        # would rescan both feeds.
        batch_df.persist(StorageLevel.DISK_ONLY)
        try:
            titles, events = self._take_in(batch, batch_df)
        finally:
            batch_df.unpersist()
        counts = count_events_in_window(titles.drop("day"), events, DAY)
        self._table.merge(batch, _add_day_column(counts))

    def _take_in(self, batch: str, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Store a batch's link events. Return the titles to recount and all events near them."""

        def get_day_keys(df: DataFrame, offset: int) -> DataFrame:
            days = explode(array("day", col("day") + offset)).alias("day")
            return df.select("page_id", days).distinct()

        new_links = batch_df.filter(col("line_no").isNull()).withColumn("cnt", lit(1))
        affected = self._table.read(matching=get_day_keys(new_links, -1)).select(
            *batch_df.columns
        )
        titles = materialize(
            affected.union(batch_df.filter(col("line_no").isNotNull()))
        )

        keys = get_day_keys(titles, 1)
        nearby = self._sightings.read(matching=keys)
        # A batch replayed after a crash may have stored its events already.
        if batch not in self._sightings.batches:
            nearby = nearby.union(
                new_links.join(keys, keys.columns, "semi").select(*nearby.columns)
            )
        events = materialize(
            nearby.groupBy("page_id", "seen_at").agg(F.sum("cnt").alias("cnt"))
        )
        self._sightings.add(batch, new_links)
        return titles, events
