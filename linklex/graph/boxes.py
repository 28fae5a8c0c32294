"""Closed frequent itemset mining by pattern growth, to find pages often linked to together.

Each referrer is a transaction, and its targets are the items. A *branch* is a prefix of ``pages``
with its conditional transactions, each projected to the targets that can still extend the prefix
(``rest``). Expanding a branch counts those targets and creates a child branch for each frequent
one, keeping only the more frequent targets (Li et al., "PFP", 2008). The most linked page therefore
has the smallest branch, and identical projections are merged into one weighted row. Branches are
expanded with joins until they are small enough to be mined in a single task.

Expansion is quadratic in a source's number of frequent targets, so the highest-degree sources
(supernodes) are not stored as rows. Each is instead one bit in its targets' ``giants`` bitmask.
There are too few supernodes to reach the minimum support on their own.
"""

from __future__ import annotations

import operator
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    bit_count,
    bit_or,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from linklex.operators.ranking import require_positive
from linklex.operators.skew import join_skewed, get_rows_per_shard
from linklex.scratch import Checkpoint, CheckpointedUnion, materialize

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``mark`` is a fingerprint of the referrer set: the XOR of each referrer's hash.
_ITEMSET_SCHEMA = pa.schema(
    {"pages": pa.list_(pa.int64()), "referrers": "int64", "mark": "int64"}
)
_BRANCH_COLUMNS = [*_ITEMSET_SCHEMA.names, "giants"]


def mine_closed_itemsets(
    links: DataFrame, min_referrers: int = 20, min_pages: int = 3
) -> DataFrame:
    """Return each closed frequent itemset as sorted ``pages`` with its support (``referrers``).

    An itemset is closed if adding any page would reduce its support. ``links`` must be distinct
    ``src``, ``dst`` rows. The result is exact, and itemsets may overlap or be nested.
    """
    require_positive(min_referrers=min_referrers, min_pages=min_pages)
    spark = links.sparkSession
    checkpoint = Checkpoint()
    candidates = CheckpointedUnion(spark.createDataFrame(_ITEMSET_SCHEMA.empty_table()))

    def mine_small_branch(branch: pa.Table) -> pa.Table:
        itemsets = (
            itemset
            for itemset in _mine_branch(branch, min_referrers)
            if len(itemset[0]) >= min_pages
        )
        return pa.Table.from_struct_array(
            pa.array(itemsets, pa.struct(_ITEMSET_SCHEMA))
        )

    level = _build_root_level(links, min(min_referrers - 1, 63))
    has_large_branches = True
    while has_large_branches:
        closures, transactions = _expand_level(level, min_referrers)
        candidates.add(closures.where(size("pages") >= min_pages))
        is_large = col("cells") > get_rows_per_shard(spark)
        branch_sizes = checkpoint.save(
            transactions.groupBy(*_BRANCH_COLUMNS)
            .agg(F.sum(size("rest")).alias("cells"), F.max(size("rest")).alias("most"))
            .where(size("pages") + col("most") >= min_pages),
            large=count_if(is_large),
        )
        with_sizes = join_skewed(
            transactions, branch_sizes.select("pages", "cells"), ["pages"], size="cells"
        )
        small_branches = with_sizes.where(~is_large).groupBy("pages")
        has_large_branches = checkpoint.metrics["large"]
        candidates.add(
            materialize(
                small_branches.applyInArrow(
                    mine_small_branch, from_arrow_schema(_ITEMSET_SCHEMA)
                )
            )
        )
        if has_large_branches:
            level = _build_level(
                branch_sizes.where(is_large), materialize(with_sizes.where(is_large))
            )
    # A branch excludes less frequent pages, so its itemsets may not be globally closed. Another
    # branch finds the closure, so keep the largest itemset for each referrer set.
    largest_itemset = sort_array(max_by("pages", size("pages"))).alias("pages")
    return (
        candidates.rows.groupBy("referrers", "mark")
        .agg(largest_itemset)
        .select("pages", "referrers")
    )


class _SearchLevel(NamedTuple):
    """The ``branches`` to expand, with their per-referrer ``targets`` and per-target ``counts``."""

    branches: DataFrame
    targets: DataFrame
    counts: DataFrame


def _build_root_level(links: DataFrame, max_supernodes: int) -> _SearchLevel:
    """Build the empty-prefix branch, computing each target's bitmask and support in one pass."""
    links = links.dropna(subset=["src", "dst"])
    out_degrees = links.groupBy("src").count()
    supernode_ids = [
        row.src
        for row in out_degrees.orderBy(desc("count"), "src").take(max_supernodes)
    ]
    supernode_array = lit(supernode_ids).cast("array<bigint>")
    fingerprinted = (
        links.withColumn("place", array_position(supernode_array, col("src")))
        .withColumn("bit", expr("if(place > 0, shiftleft(1L, int(place) - 1), 0)"))
        .withColumn("row_mark", expr("if(place > 0, bit, xxhash64(src))"))
    )
    targets = fingerprinted.where("place = 0").selectExpr(
        "row_mark", "1L as weight", "dst"
    )
    counts = fingerprinted.groupBy("dst").agg(
        bit_or("bit").alias("dst_giants"),
        count("*").alias("dst_referrers"),
        bit_xor("row_mark").alias("dst_mark"),
    )
    root_exprs = [
        "cast(array() as array<bigint>) as pages",
        *(f"-1L as {name}" for name in _BRANCH_COLUMNS[1:]),
    ]
    return _SearchLevel(
        links.sparkSession.range(1, numPartitions=1).selectExpr(*root_exprs),
        targets.selectExpr(*root_exprs, "*"),
        counts.selectExpr(*root_exprs, "*"),
    )


def _build_level(branches: DataFrame, transactions: DataFrame) -> _SearchLevel:
    """Build a non-root search level from its branches and their conditional transactions."""
    targets = transactions.select("*", inline("rest")).drop("rest")
    supernode_mask = col("giants").bitwiseAND(col("dst_giants"))
    counts = targets.groupBy(*_BRANCH_COLUMNS, "dst", "dst_giants").agg(
        (F.sum("weight") + bit_count(supernode_mask)).alias("dst_referrers"),
        bit_xor("row_mark").bitwiseXOR(supernode_mask).alias("dst_mark"),
    )
    return _SearchLevel(
        branches.select(*_BRANCH_COLUMNS), targets.drop("dst_giants"), counts
    )


def _expand_level(
    level: _SearchLevel, min_referrers: int
) -> tuple[DataFrame, DataFrame]:
    """Return each branch's closure and the conditional transactions of its child branches."""
    frequent_items = materialize(
        level.counts.where(col("dst_referrers") >= min_referrers)
    )
    has_full_support = col("dst_referrers") == col("referrers")
    closed_pages = concat(
        "pages", sort_array(collect_list(when(has_full_support, col("dst"))))
    )
    closures = materialize(
        level.branches.unionByName(frequent_items, allowMissingColumns=True)
        .groupBy(*_BRANCH_COLUMNS)
        .agg(closed_pages.alias("closed"), F.sum("dst_referrers").alias("links"))
    )

    extensions = frequent_items.where(~has_full_support).drop(*_BRANCH_COLUMNS[1:])
    extension_struct = struct("dst_referrers", "dst", "dst_giants", "dst_mark")
    transactions = materialize(
        join_skewed(level.targets, extensions, ["pages", "dst"], size="dst_referrers")
        .groupBy("pages", "giants", "row_mark", "weight")
        .agg(sort_array(collect_list(extension_struct), asc=False).alias("choices"))
    )
    more_frequent_items = F.slice("choices", 1, col("place"))
    projected_items = transform(
        more_frequent_items,
        lambda target: target.dropFields("dst_referrers", "dst_mark"),
    )
    # A branch's frequent-link count bounds its row count, avoiding an extra pass to detect skew.
    child_transactions = materialize(
        join_skewed(
            transactions,
            closures.select("pages", "closed", "links"),
            ["pages"],
            size="links",
        )
        .select("*", posexplode("choices").alias("place", "next"))
        .groupBy(
            array_append("closed", col("next.dst")).alias("pages"),
            col("next.dst_referrers").alias("referrers"),
            col("next.dst_mark").alias("mark"),
            col("giants").bitwiseAND(col("next.dst_giants")).alias("giants"),
            projected_items.alias("rest"),
        )
        .agg(bit_xor("row_mark").alias("row_mark"), F.sum("weight").alias("weight"))
    )
    return closures.withColumn("pages", col("closed")), child_transactions


class _Transaction(NamedTuple):
    rest: frozenset[int]
    weight: int
    mark: int


def _build_transactions(branch: pa.Table, min_referrers: int) -> list[_Transaction]:
    """Convert a branch's rows and supernodes to transactions, keeping only frequent targets."""
    item_lists = branch["rest"].to_pylist()
    weights = branch["weight"].to_pylist()
    supernode_mask = branch["giants"][0].as_py()
    counts = Counter()
    for items, weight in zip(item_lists, weights):
        for target in items:
            counts[target["dst"], target["dst_giants"] & supernode_mask] += weight
    frequent_masks = dict(
        key for key, n in counts.items() if n + key[1].bit_count() >= min_referrers
    )

    filtered_items = (
        frozenset(target["dst"] for target in items) & frequent_masks.keys()
        for items in item_lists
    )
    transactions = list(
        map(
            _Transaction,
            map(frozenset, filtered_items),
            weights,
            branch["row_mark"].to_pylist(),
        )
    )
    for bit in (
        1 << i for i in range(supernode_mask.bit_length()) if supernode_mask >> i & 1
    ):
        transactions.append(
            _Transaction(
                frozenset(dst for dst, mask in frequent_masks.items() if mask & bit),
                1,
                bit,
            )
        )
    return transactions


def _mine_branch(
    branch: pa.Table, min_referrers: int
) -> Iterator[tuple[list[int], int, int]]:
    """Yield each closed itemset once by adding pages in ascending order (Uno et al., 2004)."""
    prefix = branch["pages"][0].as_py()
    stack = [(_build_transactions(branch, min_referrers), frozenset(), float("-inf"))]
    while stack:
        transactions, parent_closure, last_page = stack.pop()
        item_sets, weights, fingerprints = zip(*transactions)
        closure = frozenset.intersection(*item_sets)
        if any(page < last_page for page in closure - parent_closure):
            continue
        yield [*prefix, *closure], sum(weights), reduce(operator.xor, fingerprints)
        transactions_by_page = defaultdict(list)
        for transaction in transactions:
            for page in transaction.rest - closure:
                transactions_by_page[page].append(transaction)
        for page, page_transactions in transactions_by_page.items():
            if (
                page > last_page
                and sum(transaction.weight for transaction in page_transactions)
                >= min_referrers
            ):
                stack.append((page_transactions, closure, page))
