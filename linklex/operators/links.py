"""Parse link lines into edges and compute link counts.

An *adjacency* table has ``src`` and the array ``dsts``; a source may have several rows or no
targets. An *edge* table has one ``src``, ``dst`` row per link. Duplicates and self-links count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode_outer,
    expr,
    lit,
    posexplode,
    raise_error,
    rtrim,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from linklex.functions import records
from linklex.functions.text import join_ids
from linklex.operators.skew import find_hot_keys, join_lookup
from linklex.scratch import materialize_with_count

# Long target lists are sorted in chunks of 2 ** 16 consecutive ids.
_RUN_BITS = 16


def parse_adjacency(
    lines: DataFrame, text_col: str = "text", strict: bool = False
) -> DataFrame:
    """Parse valid link lines, replacing the text column with ``src`` and ``dsts``.

    Invalid lines are skipped. With ``strict``, blank lines are skipped and the rest fail the job.
    """
    line = col(text_col)
    is_valid = records.is_link_line(line)
    if strict:
        error = raise_error(concat(lit("invalid link line: "), line))
        is_valid = (
            when(is_valid, True).when(records.is_blank(line), False).otherwise(error)
        )
    return (
        lines.filter(is_valid)
        .withColumns(
            {"src": records.link_source(line), "dsts": records.link_targets(line)}
        )
        .drop(text_col)
    )


def find_invalid_link_lines(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Return the non-blank lines :func:`parse_adjacency` skips, with the reason as ``status``."""
    line = col(text_col)
    invalid = lines.filter(~records.is_link_line(line) & ~records.is_blank(line))
    return invalid.withColumn("status", records.link_line_status(line))


def explode_links(adjacency: DataFrame) -> DataFrame:
    """Explode ``dsts`` into one edge per non-null target, preserving all other columns."""
    # A plain explode would make Spark parse every line twice more to check for an empty array.
    edges = adjacency.withColumn("dst", explode_outer("dsts")).drop("dsts")
    return edges.filter(col("dst").isNotNull())


def page_mentions(adjacency: DataFrame) -> DataFrame:
    """Return one ``page_id`` row per source (``is_link`` 0) and target (1), in a single scan."""
    other_cols = [name for name in adjacency.columns if name not in ("src", "dsts")]
    page_ids = concat(array("src"), coalesce("dsts", array()))
    return (
        adjacency.select(*other_cols, posexplode(page_ids).alias("place", "page_id"))
        .filter(col("page_id").isNotNull())
        .select(*other_cols, "page_id", (col("place") > 0).cast("int").alias("is_link"))
    )


def in_degree(edges: DataFrame) -> DataFrame:
    """Count incoming links per target as ``page_id`` and ``cnt``. Unlinked pages are omitted."""
    return (
        edges.filter(col("dst").isNotNull())
        .groupBy(col("dst").alias("page_id"))
        .agg(count("*").alias("cnt"))
    )


def in_degree_all(adjacency: DataFrame) -> DataFrame:
    """Count incoming links for every source and target, including pages with none."""
    return (
        page_mentions(adjacency).groupBy("page_id").agg(F.sum("is_link").alias("cnt"))
    )


def filter_unlinked(degrees: DataFrame) -> DataFrame:
    """Return the ``page_id`` of each row whose ``cnt`` is zero."""
    return degrees.filter(col("cnt") == 0).select("page_id")


def compute_page_link_stats(adjacency: DataFrame) -> DataFrame:
    """Count ``in_links``, ``out_links`` and source ``lines`` for every source and target page."""
    targets = coalesce("dsts", array())
    mentions = adjacency.select(
        size(targets).alias("listed"),
        posexplode(concat(array("src"), targets)).alias("place", "page_id"),
    )
    is_source = col("place") == 0
    return mentions.groupBy("page_id").agg(
        count_if(~is_source).alias("in_links"),
        F.sum(when(is_source, col("listed")).otherwise(0)).alias("out_links"),
        count_if(is_source).alias("lines"),
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Count ``in_links`` and ``out_links`` per page. A null ``dst`` does not count as a link."""
    endpoints = edges.select(
        "dst", posexplode(array("src", "dst")).alias("end", "page_id")
    )
    is_source = col("end") == 0
    return (
        endpoints.filter(col("page_id").isNotNull())
        .groupBy("page_id")
        .agg(
            count_if(~is_source).alias("in_links"),
            count_if(is_source & col("dst").isNotNull()).alias("out_links"),
        )
    )


def league_links(edges: DataFrame, league: DataFrame) -> DataFrame:
    """Return the edges whose target is a league ``page_id``. Duplicate members have no effect.

    Spark broadcasts a league of typical size, so other edges are dropped before any shuffle. With
    a larger league, edges to hot targets still avoid the shuffle.
    """
    members = league.select(col("page_id").alias("dst"))
    return join_lookup(edges, members, "dst", "left_semi").select(*edges.columns)


def compute_league_in_degree(edges: DataFrame, league: DataFrame) -> DataFrame:
    """Count incoming links for each league member that has any.

    The league is joined to the aggregated counts, which have no hot keys. If it is small enough to
    broadcast, Spark pushes the join below the aggregation, giving the plan of :func:`league_links`.
    """
    return in_degree(edges).join(league.select("page_id"), "page_id", "left_semi")


def aggregate_edges(edges: DataFrame) -> DataFrame:
    """Return one row per ``src`` and ``dst``, with the number of edges as ``cnt``."""
    return edges.groupBy("src", "dst").agg(count("*").alias("cnt"))


def format_target_lists(edges: DataFrame) -> DataFrame:
    """Format each source's non-null ``dst`` values as ascending, space-separated ``targets``.

    Other columns are preserved and must depend only on ``src``. A hot source is sorted and
    formatted in bounded chunks across many tasks, so only the finished text is collected in one row.
    """
    keys = [name for name in edges.columns if name != "dst"]
    targets_agg = join_ids(sort_array(collect_list("dst"))).alias("targets")
    hot_keys, hot_key_count = materialize_with_count(find_hot_keys(edges, ["src"]))
    if not hot_key_count:
        return edges.groupBy(*keys).agg(targets_agg)

    def concat_sorted_by(sort_col: str) -> Column:
        return array_join(
            sort_array(collect_list(struct(sort_col, "text")))["text"], ""
        )

    long_lists = (
        edges.join(broadcast(hot_keys), "src", "left_semi")
        .groupBy(*keys, "dst")
        .agg(expr("repeat(dst || ' ', int(count(*)))").alias("text"))
        .groupBy(*keys, shiftright("dst", _RUN_BITS).alias("run"))
        .agg(concat_sorted_by("dst").alias("text"))
        .groupBy(*keys)
        .agg(rtrim(concat_sorted_by("run")).alias("targets"))
    )
    short_lists = (
        edges.join(broadcast(hot_keys), "src", "left_anti")
        .groupBy(*keys)
        .agg(targets_agg)
    )
    return short_lists.unionByName(long_lists)
