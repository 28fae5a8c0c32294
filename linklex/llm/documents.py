"""Filter documents by ID and group them into connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count_if,
    struct,
    xxhash64,
)

from linklex.graph.components import connected_components, assign_group_ids
from linklex.graph.views import distinct_nodes
from linklex.scratch import Checkpoint, materialize, materialize_with_count

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"

# ID lists up to this size are broadcast to avoid shuffling text. Larger ones use a shuffle join.
MAX_BROADCAST_IDS = 2_000_000


def distinct_ids_for_join(ids: DataFrame) -> DataFrame:
    """Return the distinct ``doc_id`` values, with a broadcast hint if there are few enough."""
    distinct_df, count = materialize_with_count(ids.select("doc_id").distinct())
    return broadcast(distinct_df) if count <= MAX_BROADCAST_IDS else distinct_df


def filter_by_ids(docs_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``."""
    distinct_ids_df = distinct_ids_for_join(ids)
    return docs_df.join(
        distinct_ids_df, docs_df["doc_id"] == distinct_ids_df["doc_id"], "left_semi"
    )


def filter_by_verdicts(docs_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``verdicts_df``, deduplicated by ID and text.

    ``verdicts_df`` has one row per row of ``docs_df``, with its ``doc_id`` and ``text_hash`` (the
    ``xxhash64`` of its text). The hash disambiguates rows with a null or duplicate ID.

    If the IDs to drop are few enough to broadcast, only those ambiguous rows have their text
    shuffled. Otherwise all text is shuffled once. Both paths return the same result.
    """
    verdicts_by_id_df = verdicts_df.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"),
        (col("doc_id").isNull() | (F.count("*") > 1)).alias("ambiguous"),
    )
    checkpoint = Checkpoint()
    flagged_ids_df = checkpoint.save(
        verdicts_by_id_df.filter("ambiguous or not kept"),
        ids=F.count("*"),
        ambiguous=count_if("ambiguous"),
    )
    if checkpoint.metrics["ids"] > MAX_BROADCAST_IDS:
        return _filter_by_content(docs_df, verdicts_df)

    def broadcast_join(ids: DataFrame, how: str) -> DataFrame:
        non_null_id_df = docs_df.filter(docs_df["doc_id"].isNotNull())
        return non_null_id_df.join(
            broadcast(ids), docs_df["doc_id"] == ids["doc_id"], how
        )

    unflagged_df = broadcast_join(flagged_ids_df, "left_anti")
    if not checkpoint.metrics["ambiguous"]:
        return unflagged_df
    null_id_df = docs_df.filter(docs_df["doc_id"].isNull())
    ambiguous_df = broadcast_join(
        flagged_ids_df.filter("ambiguous"), "left_semi"
    ).union(null_id_df)
    return unflagged_df.union(_filter_by_content(ambiguous_df, verdicts_df))


def _filter_by_content(docs_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    def build_join_key(text_hash: Column | str) -> Column:
        return (
            struct("doc_id", text_hash)
            .cast("struct<id: bigint, hash: bigint>")
            .alias("key")
        )

    # Deduplicate first so the join reuses that partitioning instead of shuffling the text again.
    deduped_df = docs_df.select(
        build_join_key(xxhash64("text")), struct("*").alias("row")
    ).dropDuplicates(["key"])
    kept_keys_df = (
        verdicts_df.filter("kept").select(build_join_key("text_hash")).distinct()
    )
    return deduped_df.join(kept_keys_df, "key").select("row.*")


def find_document_components(links: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in an edge list with a ``component_id``, its component's lowest ID."""
    edges_df = links.toDF("src", "dst")
    groups_df = assign_group_ids(
        connected_components(distinct_nodes(edges_df), edges_df)
    )
    return materialize(
        groups_df.select("node", "group_id").toDF("doc_id", "component_id")
    )


def with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component_id`` to each row, defaulting to ``doc_id`` for documents with no links."""
    joined_df = rows.join(components, "doc_id", "left")
    return joined_df.withColumn("component_id", coalesce("component_id", "doc_id"))
