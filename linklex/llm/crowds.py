"""Exact set similarity join for matches the LSH forest may have missed in its oversized buckets.

Uses positional prefix filtering (Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008). With shingles ordered from rarest to most frequent, the overlap of two sets is
bounded by their remaining sizes from the first shared shingle on. A matching pair must therefore
share a shingle in both prefixes, which exclude boilerplate and content common to many duplicates.

Pages that fill one template with the same few values do share prefix shingles, but too few to
match. The overlap is therefore also counted, over extended prefixes where that is cheap (Wang, Li
and Feng, "Can we beat the prefix filtering?", 2012). Filtering runs on ids; full shingle sets are
joined only to the remaining candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_xor,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    size,
    struct,
    when,
    xxhash64,
)

from linklex.llm.shingles import SimilarityThreshold, shingle_set
from linklex.operators.skew import find_hot_keys, join_skewed
from linklex.scratch import materialize, materialize_with_count

# Extend each prefix with shingles up to this many times as frequent as the required ones.
_PREFIX_EXTENSION = 2


def store_shingle_sets(texts: DataFrame, threshold: SimilarityThreshold) -> DataFrame:
    """Materialize the shingle sets of distinct ``doc_id``, ``text``, ``component_id`` rows."""
    return materialize(
        texts.select(
            xxhash64("doc_id", "text").alias("set_id"),
            "doc_id",
            "component_id",
            shingle_set("text", threshold.width).alias("set"),
        )
    )


def _build_prefixes(sets: DataFrame, threshold: SimilarityThreshold) -> DataFrame:
    """Return the passages that can be the first shared with a matching set of size up to ``reach``.

    A ``passage`` groups all shingles that occur in exactly the same sets, and ``weight`` is their
    count. Rows flagged ``is_indexed`` form the index that larger sets probe. ``unseen`` and
    ``unindexed`` count the set's shingles after its last prefix row and its last indexed row.
    """
    percent = threshold.percent
    sized_sets = sets.withColumn("size", size("set").cast("bigint"))
    shingles = sized_sets.select(
        "set_id", "component_id", "size", explode("set").alias("shingle")
    )
    shared_shingles = materialize(
        shingles.groupBy("shingle")
        .agg(count("*").alias("count"), bit_xor("set_id").alias("passage"))
        .filter(col("count") > 1)
    )
    set_window = Window.partitionBy("set_id")
    max_required_freq = F.max(when(col("reach") >= col("size"), col("count"))).over(
        set_window
    )
    return materialize(
        join_skewed(shingles, shared_shingles, ["shingle"], size="count")
        .groupBy("set_id", "component_id", "size", "count", "passage")
        .agg(count("*").alias("weight"))
        .withColumn(
            "rest", F.sum("weight").over(set_window.orderBy(desc("count"), "passage"))
        )
        .filter(100 * col("rest") >= percent * col("size"))
        .withColumn("reach", expr(f"rest * {100 + percent} div {percent} - size"))
        .withColumn("beyond", col("rest") - col("weight"))
        .withColumn("is_indexed", col("count") <= _PREFIX_EXTENSION * max_required_freq)
        .select(
            *[
                "set_id",
                "component_id",
                "size",
                "passage",
                "weight",
                "reach",
                "is_indexed",
            ],
            F.min("beyond").over(set_window).alias("unseen"),
            F.min(when(col("is_indexed"), col("beyond")))
            .over(set_window)
            .alias("unindexed"),
        )
    )


def _meets_threshold(overlap: Column, threshold: SimilarityThreshold) -> Column:
    """Check whether ``overlap`` meets the Jaccard threshold for sets of ``size`` and ``other_size``."""
    percent = threshold.percent
    return (100 + percent) * overlap.cast("bigint") >= percent * expr(
        "size + other_size"
    )


def _join_pair_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Join each pair to both of its sets, prefixing the second set's columns with ``other_``."""
    other_sets = sets.toDF("other_id", *(f"other_{name}" for name in sets.columns[1:]))
    pairs_with_other = join_skewed(pairs, other_sets, ["other_id"])
    return join_skewed(
        pairs_with_other, sets, ["set_id"], hot=find_hot_keys(pairs, ["set_id"])
    )


def _find_prefix_matches(
    prefixes: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Return pairs that pass the positional filter and a component-level overlap filter.

    The larger set of a pair first probes *buckets*, which group the indexed sets by prefix passage,
    component and size, and is then joined to the members of the qualifying buckets. Duplicates
    already in the same component are therefore never paired.
    """
    bucket_keys = ["passage", "other_component", "other_size"]
    index_entries = (
        prefixes.filter("is_indexed")
        .select("passage", "component_id", "size", "reach", "unindexed", "set_id")
        .toDF(*bucket_keys, "other_reach", "other_unseen", "other_id")
    )
    max_aggs = (F.max(name).alias(name) for name in ("other_reach", "other_unseen"))
    buckets = materialize(index_entries.groupBy(*bucket_keys).agg(*max_aggs))

    other_is_smaller = (col("other_size") < col("size")) | (
        (col("other_size") == col("size"))
        & (col("other_component") < col("component_id"))
    )
    positional_filter = (col("other_size") <= col("reach")) & (
        col("size") <= col("other_reach")
    )
    max_overlap = F.sum("weight") + F.max(greatest("unseen", "other_unseen"))
    # If Spark broadcasts the buckets, partitioning by set_id avoids shuffling the join output.
    num_partitions = int(prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prefixes_by_set = prefixes.repartition(num_partitions, "set_id")
    hot_keys = find_hot_keys(prefixes, ["passage"])
    candidate_groups = materialize(
        join_skewed(prefixes_by_set, buckets, ["passage"], hot=hot_keys)
        .filter((col("other_component") != col("component_id")) & other_is_smaller)
        .filter(threshold.sizes_allow(col("size"), col("other_size")))
        .groupBy("set_id", "size", "other_component", "other_size")
        .agg(
            bool_or(positional_filter).alias("is_early"),
            max_overlap.alias("most_shared"),
        )
        .filter(col("is_early") & _meets_threshold(col("most_shared"), threshold))
        .select("set_id", "other_component", "other_size")
    )
    probes = join_skewed(candidate_groups, prefixes, ["set_id"]).filter(
        "other_size <= reach"
    )
    required_entries = index_entries.filter("other_size <= other_reach")
    return (
        join_skewed(required_entries, probes, bucket_keys)
        .filter(positional_filter)
        .select("set_id", "other_id")
        .distinct()
    )


def cross_component_candidates(
    sets: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Return distinct ``set_id``, ``other_id`` candidate pairs covering every cross-component match.

    Any overlap outside the two prefixes lies in the ``unseen`` suffix of one of the sets.
    """
    prefixes = _build_prefixes(sets, threshold)
    pairs, num_pairs = materialize_with_count(_find_prefix_matches(prefixes, threshold))
    if not num_pairs:
        return pairs
    prefix_list = collect_list(struct("passage", "weight")).alias("prefix")
    joined = _join_pair_sets(
        pairs,
        materialize(prefixes.groupBy("set_id", "size", "unseen").agg(prefix_list)),
    )
    weights = array_intersect("prefix", "other_prefix")["weight"]
    max_overlap = aggregate(
        weights, greatest("unseen", "other_unseen"), lambda acc, x: acc + x
    )
    return joined.filter(_meets_threshold(max_overlap, threshold)).select(
        "set_id", "other_id"
    )


def cross_component_links(sets: DataFrame, threshold: SimilarityThreshold) -> DataFrame:
    """Return the ``doc_id`` pairs that link two components, verified on the full shingle sets."""
    pairs, num_pairs = materialize_with_count(
        cross_component_candidates(sets, threshold)
    )
    if not num_pairs:
        return pairs.toDF("doc_id", "other_doc_id")
    joined = _join_pair_sets(
        pairs, sets.selectExpr("set_id", "doc_id", "set", "bigint(size(set)) as size")
    )
    overlap = size(array_intersect("set", "other_set"))
    return joined.filter(_meets_threshold(overlap, threshold)).select(
        "doc_id", "other_doc_id"
    )
