"""Exact top-N co-occurrence: for each item, find the items that share the most groups with it.

Pairwise counting is quadratic in group size, so it is used only for *narrow* groups. An item's
*wide* groups are stored in its *profile* instead, largest first, and the wide groups two items
share are the intersection of their profiles. Items with equal profiles are interchangeable except
for the tie-break, so a few representatives replace them all: a group that holds a third of the
table costs one row per member instead of one per pair.

When profiles are too diverse for that, each item first scores a few promising partners. The lowest
of its top scores becomes a pruning threshold: only the item's rarest groups can contain a partner
that reaches it, and that partner's profile weight must reach it too. This prunes most pairs but
does not change the complexity: if many items have unrelated profiles over the same few groups, the
work is still quadratic in group size.

An item in too many wide groups for a profile is a *hub*. Its pairs are counted like narrow ones,
which is also quadratic if a group is full of hubs. Tiled joins spread both cases across tasks.

An item is *busy* if it is in a wide group, or in too many groups for one task; otherwise it is
*quiet*. Only pairs of two busy items need profiles and tiled joins. A quiet item's co-members are
shuffled as arrays and counted in one task, so pairs below the minimum count are never shuffled as
individual rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linklex.operators.ranking import limit_per_group
from linklex.operators.skew import (
    SHARD_COLUMN,
    replicate_to_shards,
    assign_shards,
    find_hot_keys,
    join_skewed,
)
from linklex.scratch import Checkpoint, materialize, materialize_with_count
from linklex.session import small_tasks

# Number of a group's rows that one task joins to the other side in a tiled join.
_TILE = 256

# Number of quiet-item pairs that one task aggregates, and therefore holds in memory.
_PAIRS_PER_TASK = 400_000

# Highest-weight profiles scored per group and requested partner to set an item's pruning threshold.
_SCOUTS_PER_PARTNER = 6


def find_top_cooccurrences(
    memberships: DataFrame,
    n: int,
    min_shared: int,
    tie_break: Callable[[str], Column],
    max_narrow: int = 128,
    max_profile: int = 32,
) -> DataFrame:
    """Return each item's top ``n`` partners among those sharing at least ``min_shared`` groups.

    ``memberships`` has distinct ``group``, ``item`` rows. ``tie_break`` is ``F.asc`` or ``F.desc``.
    ``max_narrow`` and ``max_profile`` only shift work between pairwise counting and profiles.
    Returns ``item``, ``partner``, the number of ``shared`` groups and ``pos``.
    """
    with small_tasks(memberships):
        rows = materialize(memberships.filter(col("group").isNotNull()))
        flagged = _flag_wide_groups(rows, max_narrow)
        narrow = flagged.filter("not wide")
        wide = materialize(flagged.filter("wide"))
        groups = materialize(_deduplicate_groups(wide))
        weighted = materialize(join_skewed(wide, groups, ["group"], size="size"))
        profiles, profile_count = materialize_with_count(
            _build_item_profiles(weighted, max_profile)
        )

        hot = materialize(find_hot_keys(rows, ["item"]))
        member_lists, quiet_pair_count = _build_member_lists(
            _flag_busy_items(narrow, weighted, hot)
        )
        members = materialize(
            join_skewed(
                _get_busy_memberships(member_lists, weighted),
                profiles,
                ["item"],
                "left",
            )
        )
        candidates = _score_busy_pairs(members, min_shared).unionByName(
            _score_quiet_pairs(member_lists, quiet_pair_count, min_shared)
        )
        if profile_count:
            candidates = _add_profile_pairs(
                candidates, profiles, n, min_shared, tie_break
            )
        order = [desc("shared"), tie_break("partner")]
        return materialize(limit_per_group(candidates, ["item"], order, n))


def _mark(rows: DataFrame, name: str, keys: DataFrame, hot: DataFrame) -> DataFrame:
    """Add a boolean column ``name`` indicating whether a row matches one of the distinct ``keys``.

    The keys are materialized first, so Spark knows their size and avoids a shuffle if they are few.
    """
    lookup = materialize(replicate_to_shards(keys, hot, keys.columns)).withColumn(
        name, lit(True)
    )
    flagged = assign_shards(rows, hot, keys.columns).join(
        lookup, [*keys.columns, SHARD_COLUMN], "left"
    )
    return flagged.drop(SHARD_COLUMN).fillna(False, [name])


def _flag_wide_groups(rows: DataFrame, max_narrow: int) -> DataFrame:
    wide = materialize(rows.groupBy("group").count().filter(col("count") > max_narrow))
    return _mark(
        rows, "wide", wide.select("group"), find_hot_keys(wide, ["group"], "count")
    )


def _deduplicate_groups(memberships: DataFrame) -> DataFrame:
    """Keep one ``group`` per distinct set of two or more items, with its frequency as ``weight``.

    Sets are compared by ``size`` and a 128-bit fingerprint, so members are never collected.
    """
    hashes = [
        bit_xor(xxhash64(lit(seed), "item")).alias(seed) for seed in ("high", "low")
    ]
    return (
        memberships.groupBy("group")
        .agg(count("*").alias("size"), *hashes)
        .filter(col("size") > 1)
        .groupBy("size", "high", "low")
        .agg(F.min("group").alias("group"), count("*").alias("weight"))
        .drop("high", "low")
    )


def _tiled_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str] = ("group",)
) -> DataFrame:
    return join_skewed(
        rows, other, on, hot=find_hot_keys(rows, on, rows_per_shard=_TILE)
    )


def _sum_group_weights(groups: Column) -> Column:
    total = aggregate(
        groups, lit(0).cast("bigint"), lambda acc, group: acc + group["weight"]
    )
    return coalesce(total, lit(0))


def _build_item_profiles(wide: DataFrame, max_profile: int) -> DataFrame:
    """Build the ``profile`` of every non-hub item that belongs to a wide group."""
    largest = limit_per_group(wide, ["item"], [desc("size"), "group"], max_profile + 1)
    groups = sort_array(collect_list(struct("size", "group", "weight")), asc=False)
    profiles = largest.groupBy("item").agg(groups.alias("profile"))
    return profiles.filter(size("profile") <= max_profile)


def _flag_busy_items(narrow: DataFrame, wide: DataFrame, hot: DataFrame) -> DataFrame:
    return _mark(
        narrow, "is_busy", wide.select("item").union(hot.select("item")).distinct(), hot
    )


def _build_member_lists(narrow: DataFrame) -> tuple[DataFrame, int]:
    """Return each distinct narrow ``group`` with its ``quiet`` and ``busy`` items and ``weight``.

    Also returns the number of pairs in those lists that include a quiet item.
    """
    member_aggs = [
        sort_array(collect_list(when(is_kind, col("item")))).alias(kind)
        for kind, is_kind in (("quiet", ~col("is_busy")), ("busy", col("is_busy")))
    ]
    quiet_count = size("quiet").cast("bigint")
    busy_count = size("busy")
    checkpoint = Checkpoint()
    member_lists = checkpoint.save(
        # A narrow group's rows are scattered across partitions, so map-side aggregation saves little.
        narrow.repartition("group")
        .groupBy("group")
        .agg(*member_aggs)
        .filter(quiet_count + busy_count > 1)
        .groupBy("quiet", "busy")
        .agg(F.min("group").alias("group"), count("*").alias("weight")),
        pairs=F.sum(quiet_count * (quiet_count - 1) / 2 + quiet_count * busy_count),
    )
    return member_lists, int(checkpoint.metrics["pairs"] or 0)


def _get_busy_memberships(member_lists: DataFrame, wide: DataFrame) -> DataFrame:
    """Return the memberships of busy items in groups that contain at least two of them."""
    narrow = member_lists.filter(size("busy") > 1).select(
        "group", explode("busy").alias("item"), "weight", lit(False).alias("wide")
    )
    return narrow.unionByName(wide.select(*narrow.columns))


def _symmetrize_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    directed_pairs = array(
        struct(col(left_col).alias("item"), col(right_col).alias("partner")),
        struct(col(right_col).alias("item"), col(left_col).alias("partner")),
    )
    return pairs.select(inline(directed_pairs), "shared")


def _score_quiet_pairs(
    member_lists: DataFrame, pairs: int, min_shared: int
) -> DataFrame:
    """Compute full scores for pairs that include a quiet item.

    A pair of two quiet items is counted once, under the smaller item.
    """
    num_partitions = int(
        member_lists.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    greater_items = F.slice("quiet", col("place") + 2, size("quiet"))
    scored = (
        member_lists.select("*", posexplode("quiet").alias("place", "item"))
        .select("item", "weight", concat(greater_items, "busy").alias("partners"))
        .filter(size("partners") > 0)
        .repartition(max(num_partitions, pairs // _PAIRS_PER_TASK), "item")
        .select("item", "weight", explode("partners").alias("partner"))
        .groupBy("item", "partner")
        .agg(F.sum("weight").alias("shared"))
        .filter(col("shared") >= min_shared)
    )
    return _symmetrize_pairs(scored, "item", "partner")


def _score_busy_pairs(members: DataFrame, min_shared: int) -> DataFrame:
    """Compute full scores for busy pairs that share a narrow group or include a hub."""
    is_pairwise = ~col("wide") | col("profile").isNull()
    partners = members.select(
        "group",
        col("item").alias("partner"),
        col("profile").alias("partner_profile"),
        is_pairwise.alias("partner_counted"),
    )
    items = members.filter(is_pairwise).select("group", "item", "profile", "weight")
    pairs = (
        _tiled_join(partners, items)
        .filter(~col("partner_counted") | (col("item") < col("partner")))
        .groupBy(
            least("item", "partner").alias("low"),
            greatest("item", "partner").alias("high"),
            array_intersect("profile", "partner_profile").alias("in_profiles"),
        )
        .agg(F.sum("weight").alias("shared"))
        .filter((col("shared") >= min_shared) | (size("in_profiles") > 0))
        .withColumn("shared", col("shared") + _sum_group_weights(col("in_profiles")))
        .filter(col("shared") >= min_shared)
    )
    return _symmetrize_pairs(pairs, "low", "high")


def _add_profile_pairs(
    counted: DataFrame,
    profiles: DataFrame,
    n: int,
    min_shared: int,
    tie_break: Callable[[str], Column],
) -> DataFrame:
    """Add enough pairs to cover every top partner that co-occurs with an item only in profiles.

    Two such items are compared in their smallest common group, where only each profile's prefix up
    to that group (``head``, with total weight ``heft``) matters. Their other groups underestimate
    the score, which is harmless. The largest group has one distinct prefix, the second largest at
    most two, and so on.
    """
    heads = (
        profiles.select(
            "item", "profile", posexplode("profile.group").alias("place", "group")
        )
        .select("item", "group", F.slice("profile", 1, col("place") + 1).alias("head"))
        .withColumn("heft", _sum_group_weights(col("head")))
        .filter(col("heft") >= min_shared)
    )
    # Use n + 1 throughout, since an item may be among its own best matches.
    representatives, representative_count = materialize_with_count(
        limit_per_group(heads, ["group", "head"], [tie_break("item")], n + 1)
    )
    column_mapping = {"item": "partner", "head": "partner_head"}
    partners = representatives.drop("pos").withColumnsRenamed(column_mapping)
    probes = representatives.filter(col("pos") == 1).select("group", "head")
    order = [desc("shared"), tie_break("partner")]

    def merge_top_pairs(pairs: DataFrame, existing: DataFrame) -> DataFrame:
        scored = pairs.withColumn(
            "shared", _sum_group_weights(array_intersect("head", "partner_head"))
        )
        eligible = scored.filter(col("shared") >= min_shared).drop(
            "partner_head", "heft"
        )
        top_matches = limit_per_group(eligible, probes.columns, order, n + 1)
        combined = (
            join_skewed(heads, top_matches, probes.columns)
            .filter(col("item") != col("partner"))
            .groupBy("item", "partner")
            .agg(F.max("shared").alias("shared"))
            .unionByName(existing)
        )
        # A pair appears at most twice, so an item's top 2n rows contain its top n partners. One
        # shuffle by item serves both deduplication and ranking.
        top_rows = limit_per_group(combined, ["item"], order, 2 * n)
        return limit_per_group(top_rows, ["item", "partner"], [desc("shared")], 1).drop(
            "pos"
        )

    seed_count = _SCOUTS_PER_PARTNER * (n + 1)
    pair_count = count("*").cast("double") * count_if(col("pos") == 1)
    group_costs = representatives.groupBy("group").agg(pair_count.alias("pairs"))
    if (
        group_costs.agg(F.sum("pairs")).first()[0] or 0
    ) <= 4 * seed_count * representative_count:
        return merge_top_pairs(_tiled_join(partners, probes), counted)

    seeds = limit_per_group(
        partners, ["group"], [desc("heft"), tie_break("partner")], seed_count
    )
    seed_pairs = merge_top_pairs(_tiled_join(probes, seeds), counted)
    initial_top = materialize(limit_per_group(seed_pairs, ["item"], order, n))
    thresholds = initial_top.filter(col("pos") == n).select(
        "item", col("shared").alias("bar")
    )
    with_thresholds = join_skewed(heads, thresholds, ["item"], "left").fillna(
        min_shared, ["bar"]
    )
    return merge_top_pairs(
        _pairs_above_bars(with_thresholds, partners), initial_top.drop("pos")
    )


def _pairs_above_bars(heads: DataFrame, partners: DataFrame) -> DataFrame:
    """Pair profile prefixes with partners where both weights reach the threshold ``bar``."""
    probes = (
        heads.filter("heft >= bar")
        .groupBy("group", "head")
        .agg(F.min("bar").alias("bar"))
    )
    weights = partners.select("group", "heft").distinct()
    eligible = materialize(
        join_skewed(materialize(probes), weights, ["group"]).filter("heft >= bar")
    )
    return _tiled_join(eligible, partners, ("group", "heft"))
