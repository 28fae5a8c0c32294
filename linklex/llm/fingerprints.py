"""Compute and compare edit-distance fingerprints, and use them to find near-duplicate documents.

Texts whose fingerprints match on a full band form a candidate pair, which is then verified by exact
edit distance. Identical texts have identical fingerprints, and null text is treated as empty. Long
texts are not truncated, and empty input returns an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from linklex.llm.banding import EditThreshold, plan_banding
from linklex.llm.batches import apply_in_slices, list_array, struct_array, text_or_empty
from linklex.llm.documents import (
    find_document_components,
    distinct_ids_for_join,
    with_component_id,
    filter_by_ids,
)
from linklex.llm.edit_distance import OVER_LIMIT, edit_distances
from linklex.llm.edit_embedding import EditEmbedding
from linklex.operators.ranking import limit_per_group
from linklex.operators.skew import (
    SHARD_COLUMN,
    assign_shards,
    find_hot_keys,
    join_skewed,
    get_rows_per_shard,
)
from linklex.scratch import materialize, materialize_with_count

# Use large slices so that each has enough texts of similar length to vectorize over.
_SLICE_BYTES = 1 << 24

# Shorter bands than in the pairwise default reach the same recall with half as many fingerprints.
_CORPUS_EMBEDDING = EditEmbedding(walks=3, bands_per_walk=4, band_size=8)

# Number of bucket centres (most central texts) each text is compared with in the first pass.
_INITIAL_CANDIDATES = 2

# Sample one in this many texts to estimate the sizes of the largest buckets.
_SAMPLE_EVERY = 64


def _to_hex(fingerprints: np.ndarray) -> pa.Array:
    return pa.array([fp.tobytes().hex() for fp in fingerprints], pa.string())


def fingerprint(
    text: Column | str, embedding: EditEmbedding = EditEmbedding()
) -> Column:
    """Return the fingerprint of the full text as a fixed-length hex string."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return _to_hex(embedding.fingerprints(texts.to_pylist()))

    return apply_in_slices(
        text_or_empty(text), lambda: compute_fingerprints, "string", _SLICE_BYTES
    )


def compare_texts(
    *texts: Column | str,
    embedding: EditEmbedding = EditEmbedding(),
    max_edits: int = 32,
) -> Column:
    """Compare each of a row's ``texts`` with the first, returning an array of one struct per text.

    ``fingerprint`` is the text's own fingerprint, ``likeness`` is the fraction of matching samples
    (0 to 1), and ``shared_bands`` is the number of matching bands. ``edits`` is the exact edit
    distance, or null if no band matches or the distance exceeds ``max_edits``. Rows are processed
    independently.
    """
    num_texts = len(texts)

    def compare_rows(rows: pa.ListArray) -> pa.Array:
        encoded = rows.flatten().dictionary_encode()
        unique_texts = encoded.dictionary.to_pylist()
        text_idx = encoded.indices.to_numpy()
        fingerprints = embedding.fingerprints(unique_texts)
        first_idx = np.repeat(text_idx[::num_texts], num_texts)
        matches = fingerprints[text_idx] == fingerprints[first_idx]
        shared_bands = matches.all(axis=2).sum(axis=1, dtype=np.int32)
        edits = np.where(text_idx == first_idx, 0, OVER_LIMIT).astype(np.int32)
        is_candidate = (text_idx != first_idx) & (shared_bands > 0)
        pairs = np.column_stack([first_idx, text_idx])[is_candidate]
        edits[is_candidate] = edit_distances(unique_texts, pairs, max_edits)
        results = struct_array(
            fingerprint=_to_hex(fingerprints).take(text_idx),
            likeness=matches.mean(axis=(1, 2)),
            shared_bands=shared_bands,
            edits=pa.array(edits, mask=edits == OVER_LIMIT),
        )
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1, dtype=np.int32) * num_texts, results
        )

    return apply_in_slices(
        array(*map(text_or_empty, texts)),
        lambda: compare_rows,
        "array<struct<fingerprint: string, likeness: double, shared_bands: int, edits: int>>",
        2 * _SLICE_BYTES,
    )


def group_by_edit_distance(
    docs_df: DataFrame,
    embedding: EditEmbedding = _CORPUS_EMBEDDING,
    max_edits: int = 32,
    chars_per_edit: int = 8,
    miss_rate: float = 0.03,
) -> DataFrame:
    """Cluster near-duplicates, returning each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the lowest ID in the document's connected component. Two texts are linked if
    their edit distance is at most ``max_edits`` and at most one edit per ``chars_per_edit``
    characters of the longer text. There are no false positives. A pair exactly at the threshold is
    missed with a probability of about ``miss_rate``, which determines the number of bands for each
    text length; closer pairs are missed far less often. This holds for scattered edits and for a
    single inserted or deleted passage. Recall is lower for short texts with such a passage near
    both ends.

    Exact duplicates, including null and empty texts, are merged first. Long texts are fingerprinted
    and verified in full. Rows with the same ID are treated as one document. A row with a null ID is
    assigned to the component of the documents with identical text, if any. Empty input returns an
    empty result.
    """
    threshold = EditThreshold(max_edits, chars_per_edit)
    banding = plan_banding(embedding, threshold, miss_rate)

    def compute_signatures(texts: pa.Array) -> pa.Array:
        fingerprints, buckets = banding.buckets(texts.to_pylist())
        return struct_array(
            fingerprint=_to_hex(fingerprints), buckets=list_array(buckets)
        )

    text = text_or_empty()
    return_type = "fingerprint string, buckets array<bigint>"
    signatures_df = materialize(
        docs_df.select(
            "doc_id",
            unhex(sha2(text, 256)).alias("digest"),
            length(text).alias("length"),
            apply_in_slices(
                text, lambda: compute_signatures, return_type, _SLICE_BYTES
            ).alias("signed"),
        ).select("doc_id", "digest", "length", "signed.*")
    )
    digest_groups_df = materialize(
        signatures_df.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .dropna()
    )
    # Among exact duplicates, only the document with the lowest ID is added to the LSH buckets.
    duplicate_groups_df = digest_groups_df.filter(col("copies") > 1).withColumnRenamed(
        "doc_id", "first_id"
    )
    duplicates_df = join_skewed(
        signatures_df.select("doc_id", "digest"),
        duplicate_groups_df,
        ["digest"],
        size="copies",
    )
    row_key = xxhash64("doc_id", "digest")
    excluded_keys_df = distinct_ids_for_join(
        duplicates_df.filter("doc_id > first_id").select(row_key.alias("doc_id"))
    ).toDF("key")
    members_df = (
        signatures_df.filter(col("doc_id").isNotNull())
        .join(excluded_keys_df, row_key == col("key"), "left_anti")
        .select("doc_id", "length", explode("buckets").alias("bucket"))
    )
    components_df = _find_components(
        docs_df, _filter_shared_buckets(members_df), threshold
    )
    digest_components_df = with_component_id(
        digest_groups_df.select("doc_id", "digest", "copies"), components_df
    )
    joined_df = join_skewed(
        signatures_df.drop("buckets"),
        digest_components_df.drop("doc_id"),
        ["digest"],
        "left",
        "copies",
    )
    return joined_df.select("doc_id", "fingerprint", "component_id")


def _filter_shared_buckets(members_df: DataFrame) -> DataFrame:
    """Drop singleton buckets and add ``centrality``, which is highest for a cluster's original."""
    # Detect hot buckets from a sample so that the bands are shuffled only once. The sample only
    # decides which buckets are sharded and does not affect the result.
    sample_df = members_df.filter(pmod(xxhash64("doc_id"), lit(_SAMPLE_EVERY)) == 0)
    rows_per_shard = get_rows_per_shard(members_df.sparkSession) // _SAMPLE_EVERY + 1
    hot_keys_df = materialize(
        find_hot_keys(sample_df, ["bucket"], rows_per_shard=rows_per_shard)
    )
    return materialize(
        assign_shards(members_df, hot_keys_df, ["bucket"])
        .withColumn(
            "count", count("*").over(Window.partitionBy("bucket", SHARD_COLUMN))
        )
        .join(broadcast(hot_keys_df), "bucket", "left")
        .withColumn("count", col("count") * coalesce("_shards", lit(1)))
        .filter(col("count") > 1)
        .withColumn("centrality", F.sum("count").over(Window.partitionBy("doc_id")))
        .select(*members_df.columns, "centrality")
    )


def _find_components(
    docs_df: DataFrame, members_df: DataFrame, threshold: EditThreshold
) -> DataFrame:
    """Find connected components over all within-bucket links, avoiding an all-pairs comparison.

    The first pass compares each text with the centres of its buckets, which connects most
    near-duplicates of an original. The second pass compares only the texts outside a bucket's
    largest component with the rest of that bucket. The cost is therefore quadratic only in texts
    that share bands and have similar lengths but still exceed the threshold.
    """
    texts_df = materialize(
        filter_by_ids(docs_df.select("doc_id", text_or_empty()), members_df).distinct()
    )
    has_similar_length = (
        F.abs(col("length") - col("other.length")) <= threshold.max_edits
    )
    pair_cols = ["doc_id", col("other.doc_id").alias("other_id")]

    centres_df = members_df.groupBy("bucket").agg(
        F.max(struct("centrality", "doc_id", "length")).alias("other"),
        count("*").alias("size"),
    )
    centre_pairs_df = (
        join_skewed(members_df, centres_df, ["bucket"], size="size")
        .filter((col("doc_id") != col("other.doc_id")) & has_similar_length)
        .groupBy(*pair_cols)
        .count()
    )
    top_candidates_df = limit_per_group(
        centre_pairs_df, ["doc_id"], [desc("count"), "other_id"], _INITIAL_CANDIDATES
    )
    components_df = find_document_components(
        materialize(_verify_pairs(top_candidates_df, texts_df, threshold))
    )

    members_df = materialize(
        with_component_id(members_df.drop("centrality"), components_df)
    )
    outliers_df = _outside_largest_component(members_df).select(
        "bucket", struct("*").alias("other")
    )
    remaining_pairs_df = (
        join_skewed(members_df, outliers_df, ["bucket"])
        .filter((col("component_id") != col("other.component_id")) & has_similar_length)
        .select(
            least(*pair_cols).alias("doc_id"), greatest(*pair_cols).alias("other_id")
        )
        .distinct()
    )
    new_links_df, num_new_links = materialize_with_count(
        _verify_pairs(remaining_pairs_df, texts_df, threshold)
    )
    return (
        find_document_components(components_df.union(new_links_df))
        if num_new_links
        else components_df
    )


def _outside_largest_component(members_df: DataFrame) -> DataFrame:
    """Return the members that are not in the largest component of their bucket."""
    largest_df = (
        members_df.groupBy("bucket", "component_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component_id")).alias("main"),
            F.sum("count").alias("size"),
        )
        .filter(col("main.count") < col("size"))
    )
    joined_df = join_skewed(members_df, largest_df, ["bucket"], size="size")
    outliers_df = joined_df.filter(col("component_id") != col("main.component_id"))
    return materialize(outliers_df.select(*members_df.columns))


def _verify_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, threshold: EditThreshold
) -> DataFrame:
    """Return the ``doc_id``, ``other_id`` pairs whose edit distance is within the threshold."""

    def check_pairs(text_pairs: pa.ListArray) -> pa.Array:
        encoded = text_pairs.flatten().dictionary_encode()
        unique_texts = encoded.dictionary.to_pylist()
        index_pairs = encoded.indices.to_numpy().reshape(-1, 2)
        limits = np.array([threshold.allowance(len(text)) for text in unique_texts])
        return pa.array(
            edit_distances(unique_texts, index_pairs, limits[index_pairs].max(axis=1))
            != OVER_LIMIT
        )

    is_match = apply_in_slices(
        array("one", "other"), lambda: check_pairs, "boolean", _SLICE_BYTES
    )
    # Pairs are small but expensive to verify, so use more partitions than their size would suggest.
    num_partitions = int(pairs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_cols = ["doc_id", "other_id"]
    joined_df = pairs_df = materialize(
        pairs_df.select(*id_cols).repartition(num_partitions, *id_cols)
    )
    for id_col, text_col in zip(id_cols, ("one", "other")):
        joined_df = join_skewed(
            joined_df,
            texts_df.toDF(id_col, text_col),
            [id_col],
            hot=find_hot_keys(pairs_df, [id_col]),
        )
    return joined_df.filter(is_match).select(*id_cols)
