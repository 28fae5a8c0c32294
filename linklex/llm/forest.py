"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree is represented by sorting its signatures, which places a document next to those with the
longest common prefix. Documents that share the first few MinHash values form a *region*. A small
region is a single leaf. In a *dense* region (the ``crowded`` column), each document's prefix is
extended until few enough documents share it, so depth adapts to local density and the number of
candidates stays small.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    inline,
    lead,
    least,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    when,
)

from linklex.llm.shingles import PATH_DEPTH, REGION_DEPTH, SimilarityThreshold
from linklex.operators.ranking import limit_per_group
from linklex.operators.skew import (
    SHARD_COLUMN,
    assign_shards,
    find_hot_keys,
    join_skewed,
)
from linklex.scratch import materialize

# A document counts as *dense* if its region is dense in more than this many trees. Two documents
# that share more than this many regions either share a leaf or are both dense.
_MAX_STRAY_DENSE_REGIONS = 2

# Regions with more leaves than this are split into separately sorted shards, each still dense.
_LEAVES_PER_RUN = 64

# Number of neighbours, and of region centres, that a dense document is initially compared with.
_INITIAL_CANDIDATES = 2


def required_tree_count(threshold: SimilarityThreshold, miss_rate: float) -> int:
    """Return the fewest trees that miss a pair at the threshold with probability <= ``miss_rate``."""
    if not 0 < miss_rate < 1:
        raise ValueError("miss_rate must lie between 0 and 1")
    collision_prob = (threshold.percent / 100) ** REGION_DEPTH

    def miss_probability(num_trees: int) -> float:
        collision_counts = range(_MAX_STRAY_DENSE_REGIONS + 1)
        return sum(
            math.comb(num_trees, n)
            * collision_prob**n
            * (1 - collision_prob) ** (num_trees - n)
            for n in collision_counts
        )

    return next(
        num_trees
        for num_trees in itertools.count(_MAX_STRAY_DENSE_REGIONS + 1)
        if miss_probability(num_trees) <= miss_rate
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the number of leading levels on which two paths match."""
    diff_bits = left.bitwiseXOR(right)
    prefix_diffs = (
        shiftrightunsigned(diff_bits, 8 * level) for level in range(PATH_DEPTH)
    )
    return sum((prefix_diff == 0).cast("int") for prefix_diff in prefix_diffs)


def build_lsh_forest(
    signatures_df: DataFrame, threshold: SimilarityThreshold, leaf_size: int
) -> DataFrame:
    """Build and materialize the forest from ``doc_id``, ``size``, ``region``, ``path`` rows.

    Returns one row per document and tree, excluding singleton regions. ``neighbours`` lists the
    documents that follow it in its leaf, falling back to the next document in sort order.
    ``centrality`` is the document's depth summed over all trees, which is highest for the original
    in a cluster of near-duplicates.
    """
    entries_df = signatures_df.select(
        "doc_id", "size", inline(arrays_zip("region", "path"))
    )
    hot_keys_df = find_hot_keys(
        entries_df, ["region"], rows_per_shard=_LEAVES_PER_RUN * leaf_size
    )
    shard_window = Window.partitionBy("region", SHARD_COLUMN)
    doc_window = Window.partitionBy("doc_id")
    sorted_window = shard_window.orderBy("path", "doc_id")

    # A prefix overflows a leaf if the document leaf_size rows ahead still shares it.
    overflow_length = _common_prefix_length(col("path"), col("far_path"))
    depth = F.max(overflow_length).over(sorted_window.rowsBetween(-leaf_size, 0)) + 1
    following = collect_list(struct("doc_id", "size", "path"))

    def to_neighbour(other: Column, index: Column) -> Column:
        shared_length = _common_prefix_length(col("path"), other["path"])
        is_neighbour = (index == 0) | (shared_length >= coalesce("depth", lit(0)))
        has_similar_size = threshold.sizes_allow(col("size"), other["size"])
        prefix_length = (shared_length + REGION_DEPTH).alias("prefix")
        return when(
            is_neighbour & has_similar_size,
            struct(other["doc_id"].alias("other_id"), prefix_length),
        )

    return materialize(
        assign_shards(entries_df, hot_keys_df, ["region"])
        .withColumn("count", count("*").over(shard_window))
        .filter(col("count") > 1)
        .withColumn("crowded", col("count") > leaf_size)
        .withColumn("far_path", lead("path", leaf_size).over(sorted_window))
        .withColumn("depth", depth)
        .withColumn(
            "following",
            following.over(sorted_window.rowsBetween(1, max(leaf_size - 1, 1))),
        )
        .withColumn("neighbours", array_compact(transform("following", to_neighbour)))
        .select(
            *["doc_id", "size", "region", "crowded", "neighbours"],
            count_if("crowded").over(doc_window).alias("crowded_trees"),
            F.sum("depth").over(doc_window).alias("centrality"),
        )
    )


def is_in_dense_region() -> Column:
    """Return whether a forest row's document is dense, i.e. in a dense region in enough trees."""
    return col("crowded_trees") > _MAX_STRAY_DENSE_REGIONS


def generate_candidate_pairs(
    forest_df: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Return distinct ``doc_id``, ``other_id`` pairs to verify, a bounded number per ``doc_id``.

    Each document is paired with its neighbours in small regions, unless they collide in too few
    trees to be linked. A dense document is also paired with the neighbours that share the longest
    prefixes across all trees, and with the most central documents of its regions.
    """
    pair_cols = ["doc_id", "other_id"]
    sparse_pairs_df = (
        forest_df.filter(~col("crowded"))
        .select("doc_id", "crowded_trees", inline("neighbours"))
        .groupBy(
            greatest(*pair_cols).alias("later"), least(*pair_cols).alias("earlier")
        )
        .agg((count("*") + F.min("crowded_trees")).alias("most_meetings"))
        .filter(col("most_meetings") > _MAX_STRAY_DENSE_REGIONS)
        .drop("most_meetings")
    )

    dense_df = forest_df.filter(col("crowded") & is_in_dense_region())
    neighbour_pairs_df = dense_df.select(
        "doc_id", inline("neighbours"), lit("neighbour").alias("kind")
    )
    centres_df = dense_df.groupBy("region").agg(
        F.max(struct("centrality", "doc_id", "size")).alias("centre"),
        count("*").alias("count"),
    )
    centre_pairs_df = (
        join_skewed(
            dense_df.select("doc_id", "size", "region"),
            centres_df,
            ["region"],
            size="count",
        )
        .filter(col("doc_id") != col("centre.doc_id"))
        .filter(threshold.sizes_allow(col("size"), col("centre.size")))
        .select("doc_id", "centre.doc_id", lit(REGION_DEPTH), lit("centre"))
    )
    scored_df = (
        neighbour_pairs_df.union(centre_pairs_df)
        .groupBy("doc_id", "kind", "other_id")
        .sum("prefix")
    )
    order_by = [desc("sum(prefix)"), "other_id"]
    top_candidates_df = limit_per_group(
        scored_df, ["doc_id", "kind"], order_by, _INITIAL_CANDIDATES
    )
    return top_candidates_df.select(*pair_cols).union(sparse_pairs_df).distinct()
