"""Skew-resistant joins for tables where one key holds a large share of the rows.

A hot key is salted into a number of shards proportional to its row count, and matching rows on the
other side are replicated to each shard. All other keys have a single shard and are not replicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
)

from linklex.scratch import materialize_with_count

SHARD_COLUMN = "_shard"

# Session config key for the row count above which a key is split.
ROWS_PER_SHARD_SETTING = "spark.linklex.rowsPerShard"

# Maximum size of the broadcast hot key list. A key beyond this limit is still joined in full,
# without salting, but it holds less than 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000


def get_rows_per_shard(spark: SparkSession) -> int:
    """Return the target number of rows per task for a single key."""
    return int(spark.conf.get(ROWS_PER_SHARD_SETTING, "50000"))


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    size: str | None = None,
    rows_per_shard: int | None = None,
) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` keys that need salting, with their number of ``_shards``.

    If ``rows`` already has one row per key, ``size`` names the column with the key's row count.
    """
    threshold = rows_per_shard or get_rows_per_shard(rows.sparkSession)
    if size is None:
        rows, size = rows.groupBy(*keys).count(), "count"
    return (
        rows.filter(col(size) > threshold)
        .select(*keys, ceil(col(size) / threshold).cast("int").alias("_shards"))
        .orderBy(desc("_shards"), *keys)
        .limit(MAX_HOT_KEYS)
    )


def assign_shards(rows: DataFrame, hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each row to a shard of its key by content hash, so task retries are deterministic."""
    shard = pmod(F.hash(*rows.columns), coalesce("_shards", lit(1)))
    return rows.join(broadcast(hot), list(keys), "left").select(
        *rows.columns, shard.alias(SHARD_COLUMN)
    )


def replicate_to_shards(
    rows: DataFrame, hot: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row to every shard of its key."""
    shard = explode(sequence(lit(0), coalesce("_shards", lit(1)) - 1))
    return rows.join(broadcast(hot), list(keys), "left").select(
        *rows.columns, shard.alias(SHARD_COLUMN)
    )


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: str | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join distinct ``rows``, whose keys may be heavily skewed, to a lookup with few rows per key.

    ``how`` is ``inner``, ``left_semi`` or ``left``. Finding hot keys takes a pass over ``rows``,
    unless ``size`` names a column of ``lookup`` with each key's row count, or ``hot`` lists them.
    """
    if how not in ("inner", "left_semi", "left"):
        raise ValueError(f"a {how} join cannot be split into shards")
    # Spark would infer these null filters for the join only. Applying them before counting hot keys
    # keeps the plans for both uses of a table identical, so its shuffle is reused.
    for key in keys:
        lookup = lookup.filter(col(key).isNotNull())
        rows = rows if how == "left" else rows.filter(col(key).isNotNull())
    if hot is None:
        hot = find_hot_keys(lookup if size else rows, keys, size)
    return (
        assign_shards(rows, hot, keys)
        .join(replicate_to_shards(lookup, hot, keys), [*keys, SHARD_COLUMN], how)
        .drop(SHARD_COLUMN)
    )


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Join possibly duplicated ``rows`` to a lookup of any size with one distinct row per ``key``.

    ``how`` is ``left_semi``, ``left_anti`` or ``left``. A lookup within the session's broadcast
    threshold is broadcast in full. Otherwise only the entries for hot keys (which may include null)
    are broadcast, so rows with those keys avoid the shuffle while all others are shuffled. A
    streaming DataFrame cannot be counted in advance and uses a regular join.
    """
    if how not in ("left_semi", "left_anti", "left"):
        raise ValueError(f"a {how} join is no lookup in a list")
    entries = lookup.distinct() if how == "left" else lookup
    if rows.isStreaming or _is_auto_broadcast(lookup):
        return rows.join(entries, key, how)
    hot, hot_key_count = materialize_with_count(
        find_hot_keys(rows, [key]).select(col(key).alias("_hot_key"))
    )
    if not hot_key_count:
        return rows.join(entries, key, how)

    def join_hot_keys(df: DataFrame, join_type: str) -> DataFrame:
        return df.join(broadcast(hot), col(key).eqNullSafe(col("_hot_key")), join_type)

    hot_entries = broadcast(join_hot_keys(lookup, "left_semi").distinct())
    hot_joined = join_hot_keys(rows, "left_semi").join(hot_entries, key, how)
    return join_hot_keys(rows, "left_anti").join(entries, key, how).union(hot_joined)


def _is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
