"""Interval merging and time-window counts over page events, and link validity intervals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count_if,
    desc,
    explode,
    lit,
    unix_micros,
    when,
)

from linklex.functions.times import micros, period_number
from linklex.operators.links import explode_links
from linklex.operators.numbering import running_totals
from linklex.operators.ranking import limit_per_group
from linklex.operators.skew import join_lookup, join_skewed
from linklex.scratch import materialize


def merge_intervals(intervals: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each page's intervals that overlap or are at most ``max_gap`` apart.

    An interval has ``page_id``, ``first_seen``, ``last_seen`` and ``cnt``, and may be one event.
    Intervals that start in the same time bucket of length ``max_gap`` always merge, so they are
    pre-aggregated before the shuffle. Even a hot page sends only one row per bucket to its window.
    """
    interval_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("cnt").alias("cnt"),
    ]
    buckets = intervals.groupBy("page_id", period_number("first_seen", max_gap)).agg(
        *interval_aggs
    )

    page_window = Window.partitionBy("page_id").orderBy("first_seen")
    prev_max_end = F.max("last_seen").over(
        page_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = unix_micros("first_seen") - unix_micros(prev_max_end)
    return (
        buckets.withColumn("after_gap", gap > micros(max_gap))
        .withColumn("spell", count_if("after_gap").over(page_window))
        .groupBy("page_id", "spell")
        .agg(*interval_aggs)
        .drop("spell")
    )


def count_events_in_window(
    probes: DataFrame, events: DataFrame, duration: timedelta
) -> DataFrame:
    """For each probe, count its page's events in the range ``[seen_at, seen_at + duration)``.

    ``probes`` has a unique ``line_no``, ``page_id`` and ``seen_at``. ``events`` has one positive
    ``cnt`` per ``page_id`` and ``seen_at``. Returns the probes with ``cnt`` and ``first_link_at``.

    A range join would pair all probes of a page with all its events. Instead, both bounds of each
    range are sorted together with the events, and the count is the difference of two running totals.
    """
    event_time = unix_micros("seen_at")
    bounds = probes.withColumn(
        "at", explode(array(event_time, event_time + micros(duration)))
    )
    timeline = bounds.withColumn("cnt", lit(0)).unionByName(
        events.withColumn("at", event_time), allowMissingColumns=True
    )
    order = ["page_id", "at", "cnt", "line_no"]
    timeline = running_totals(timeline, order, passed=col("cnt"))

    # One pass computes the preceding total and the row's own count for both probes and events.
    # Repartition first so that no task holds both a sorted range and its aggregation hash table.
    keys = ["line_no", "page_id", "seen_at"]
    prior_total = F.min(col("passed") - col("cnt"))
    totals = materialize(
        timeline.repartition(*keys)
        .groupBy(*keys, (col("cnt") == 0).alias("is_probe"))
        .agg(prior_total.alias("before"), (F.max("passed") - prior_total).alias("cnt"))
    )
    probe_counts = totals.filter("is_probe")
    next_events = totals.filter("not is_probe").select(
        "before", col("seen_at").alias("next_at")
    )
    first_link_at = when(col("cnt") > 0, col("next_at")).alias("first_link_at")
    return join_skewed(probe_counts, next_events, ["before"], "left").select(
        "line_no", "page_id", "seen_at", "cnt", first_link_at
    )


def build_link_intervals(adjacency: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the validity intervals of each link from a snapshot and the edits that follow it.

    The snapshot is version 0 of a source, and its edits are numbered chronologically. Each link in
    a version emits a marker for that version and the next; a version with only one of the two
    markers starts or ends an interval. Versions are numbered with running totals, so a heavily
    edited page is spread across tasks. Links of unedited sources skip these steps and get a single
    unbounded interval.
    """
    edits = limit_per_group(
        updates, ["src", "edited_at"], [desc("update_id")], 1
    ).select("src", "edited_at", when(~col("removed"), col("dsts")).alias("dsts"))
    edits = materialize(running_totals(edits, ["edited_at"], ["src"], version=lit(1)))
    edited_pages = materialize(edits.select("src").distinct()).withColumn(
        "is_edited", lit(True)
    )
    snapshot = materialize(join_lookup(adjacency, edited_pages, "src", "left"))
    static_links = explode_links(
        snapshot.filter("is_edited is null").drop("is_edited")
    ).distinct()
    initial = snapshot.filter("is_edited").drop("is_edited")
    versions = edits.drop("edited_at").unionByName(
        initial.withColumn("version", lit(0))
    )
    transitions = materialize(
        explode_links(versions)
        .selectExpr(
            "src",
            "dst",
            "stack(2, version, true, version + 1, false) (version, begins)",
        )
        .groupBy("src", "dst", "version")
        .agg(bool_or("begins").alias("begins"), bool_and("begins").alias("was_absent"))
        .filter(col("begins") == col("was_absent"))
    )
    # Neither the snapshot nor the version after a source's last edit has a timestamp.
    changes = join_skewed(transitions, edits.drop("dsts"), ["src", "version"], "left")
    changes = materialize(changes.filter(col("begins") | col("edited_at").isNotNull()))
    return (
        running_totals(
            changes, ["version"], ["src", "dst"], period_no=col("begins").cast("int")
        )
        .groupBy("src", "dst", col("period_no").cast("int").alias("period_no"))
        .agg(
            F.max(when(col("begins"), col("edited_at"))).alias("valid_from"),
            F.max(when(~col("begins"), col("edited_at"))).alias("valid_to"),
        )
        .unionByName(
            static_links.withColumn("period_no", lit(1)), allowMissingColumns=True
        )
    )
