"""Detect edits that revert a page to an earlier version, and the edits they undo.

No window spans all versions of a page, so a heavily edited page is spread across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    explode,
    expr,
    lit,
    transform,
    when,
    xxhash64,
)

from linklex.operators.links import explode_links
from linklex.operators.numbering import running_totals
from linklex.operators.skew import join_skewed
from linklex.scratch import materialize

# A version's content is identified by two independent 64-bit hashes of its set of targets.
_HASH_COLUMNS = ("high", "low")
_CONTENT_KEY_COLUMNS = ["src", "removed", *_HASH_COLUMNS]


def find_reverts(adjacency: DataFrame, updates: DataFrame) -> DataFrame:
    """Annotate each distinct update with the version it restores and the version that undoes it.

    Returns ``update_id``, ``src``, ``version_no``, ``restores`` and ``undone_by``.

    A version is a set of targets, or the absence of the page. The snapshot is version 0, followed
    by the edits ordered by ``edited_at`` and then ``update_id``. An edit that changes its page back
    to an earlier state ``restores`` the latest version with that state and undoes all versions in
    between. ``undone_by`` is the first version that undoes this one.
    """

    def hash_target_set(seed: str) -> Column:
        targets = when(~col("removed"), array_distinct(array_compact("dsts")))
        hashes = transform(
            coalesce(targets, array()), lambda dst: _hash_target(seed, dst)
        )
        return aggregate(
            hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
        )

    hashed = updates.withColumns(
        {seed: hash_target_set(seed) for seed in _HASH_COLUMNS}
    )
    edits = hashed.select("update_id", "edited_at", *_CONTENT_KEY_COLUMNS).distinct()
    numbered = running_totals(
        edits, ["edited_at", "update_id"], ["src"], version_no=lit(1)
    )
    edits = materialize(numbered.drop("edited_at"))

    versions = edits.drop("update_id").unionByName(
        _get_initial_versions(adjacency, edits)
    )
    occurrences = materialize(
        running_totals(versions, ["version_no"], _CONTENT_KEY_COLUMNS, time=lit(1))
    )
    previous = occurrences.selectExpr(
        *_CONTENT_KEY_COLUMNS, "time + 1 as time", "version_no as restores"
    )
    reverts = materialize(
        occurrences.join(previous, [*_CONTENT_KEY_COLUMNS, "time"])
        .filter(col("restores") < col("version_no") - 1)
        .select("src", "version_no", "restores")
    )
    return (
        edits.join(reverts, ["src", "version_no"], "left")
        .join(
            _find_first_covering_revert(edits, reverts), ["src", "version_no"], "left"
        )
        .select("update_id", "src", "version_no", "restores", "undone_by")
    )


def _hash_target(seed: str, target: Column | str) -> Column:
    return xxhash64(lit(seed), target)


def _get_initial_versions(adjacency: DataFrame, edits: DataFrame) -> DataFrame:
    """Return version 0 of every edited page."""
    edited_pages = materialize(edits.select("src").distinct())
    snapshot = materialize(join_skewed(adjacency, edited_pages, ["src"], "left_semi"))
    hashes = (bit_xor(_hash_target(seed, "dst")).alias(seed) for seed in _HASH_COLUMNS)
    return (
        edited_pages.join(
            snapshot.selectExpr("src", "false as removed").distinct(), "src", "left"
        )
        .join(
            explode_links(snapshot).distinct().groupBy("src").agg(*hashes),
            "src",
            "left",
        )
        .fillna({"removed": True} | dict.fromkeys(_HASH_COLUMNS, 0))
        .withColumn("version_no", lit(0))
    )


def _find_first_covering_revert(edits: DataFrame, reverts: DataFrame) -> DataFrame:
    """Find the first revert whose range contains each version.

    Ranges may nest, so exploding them into versions could be quadratic in a page's edit count.
    Instead, for each power of two, a range emits the first and last aligned block of that size it
    contains. These blocks cover the range, and each version joins to its enclosing block per size.
    """
    blocks = materialize(
        reverts.selectExpr(
            "*", "explode(sequence(0, int(log2(version_no - restores)))) as level"
        )
        .withColumn("first", expr("shiftright(restores, level) + 1"))
        .withColumn("last", expr("shiftright(version_no, level) - 1"))
        .filter(col("first") <= col("last"))
        .withColumn("block", explode(array("first", "last")))
        .groupBy("src", "level", "block")
        .agg(F.min("version_no").alias("undone_by"))
        .withColumn("size", expr("shiftleft(1L, level)"))
    )
    levels = blocks.select("src", "level").distinct()
    version_blocks = join_skewed(
        edits.select("src", "version_no"), levels, ["src"]
    ).withColumn("block", expr("shiftright(version_no, level)"))
    return (
        join_skewed(version_blocks, blocks, ["src", "level", "block"], size="size")
        .groupBy("src", "version_no")
        .agg(F.min("undone_by").alias("undone_by"))
    )
