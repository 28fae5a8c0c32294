"""Near-duplicate detection using MinHash and an LSH forest.

Documents with identical shingle sets are merged first. The forest generates a few candidates for
each remaining document, and each pair is verified against the full sets. In dense regions, where
the forest had to search deeper than usual, an exact search then covers the pairs that are still
unconnected, so recall is no lower there than in sparse regions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, xxhash64

from linklex.llm import crowds, forest
from linklex.llm.documents import (
    find_document_components,
    filter_by_verdicts,
    with_component_id,
    filter_by_ids,
)
from linklex.llm.shingles import SimilarityThreshold, are_similar, signature
from linklex.operators.ranking import require_positive
from linklex.operators.skew import find_hot_keys, join_skewed
from linklex.scratch import materialize, materialize_with_count


def group_near_duplicates(
    docs: DataFrame,
    threshold: SimilarityThreshold = SimilarityThreshold(),
    leaf_size: int = 8,
    miss_rate: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Label each row with ``component_id``, the lowest id in its near-duplicate component.

    The other columns are ``doc_id``, ``n_shingles``, ``kept`` (whether the row has that lowest id)
    and ``text_hash``. There are no false positive links. A pair exactly at the threshold is missed
    with probability at most ``miss_rate``, which determines the number of trees; more similar pairs
    are missed far less often. ``leaf_size`` only shifts work between the forest and the exact
    search.

    Texts that are null or have no words are never linked. Rows with the same id count as one
    document. A row with a null id joins the documents with an identical shingle set; if there are
    none, it is kept with a null ``component_id``. Long texts use all their shingles. Empty input
    gives an empty result.
    """
    require_positive(leaf_size=leaf_size)
    signature_col = signature(
        "text", threshold.width, forest.required_tree_count(threshold, miss_rate), seed
    )
    signatures = materialize(
        docs.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            signature_col.alias("signature"),
        ).select(col("doc_id").cast("bigint"), "text_hash", "signature.*")
    )
    representatives = materialize(
        signatures.filter(col("size") > 0)
        .groupBy("digest", "size", "region", "path")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .dropna()
    )
    trees = forest.build_lsh_forest(representatives, threshold, leaf_size)
    components = _find_components(docs, trees, threshold)

    groups = with_component_id(
        representatives.select("doc_id", "digest", "copies"), components
    )
    hot_keys = find_hot_keys(representatives, ["digest"], "copies")
    component_id = coalesce("component_id", "doc_id")
    return join_skewed(
        signatures.drop("region", "path"),
        groups.drop("doc_id"),
        ["digest"],
        "left",
        hot=hot_keys,
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: SimilarityThreshold = SimilarityThreshold()
) -> DataFrame:
    """Keep the document with the lowest id in each group, and only one copy of duplicate rows."""
    return filter_by_verdicts(docs, group_near_duplicates(docs, threshold))


def _find_components(
    docs: DataFrame, trees: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    pairs = materialize(forest.generate_candidate_pairs(trees, threshold))
    dense_ids = trees.filter(forest.is_in_dense_region()).select("doc_id")
    candidate_ids = pairs.select(explode(array("doc_id", "other_id")))
    texts = materialize(
        filter_by_ids(
            docs.select("doc_id", "text"), dense_ids.union(candidate_ids)
        ).distinct()
    )
    components = find_document_components(
        materialize(_verify_pairs(pairs, texts, threshold))
    )

    shingle_sets = crowds.store_shingle_sets(
        with_component_id(filter_by_ids(texts, dense_ids), components), threshold
    )
    cross_links, n_links = materialize_with_count(
        crowds.cross_component_links(shingle_sets, threshold)
    )
    return (
        find_document_components(components.union(cross_links))
        if n_links
        else components
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    with_other_text = join_skewed(
        pairs, texts.toDF("other_id", "other_text"), ["other_id"]
    )
    text_pairs = join_skewed(
        with_other_text, texts, ["doc_id"], hot=find_hot_keys(pairs, ["doc_id"])
    )
    return text_pairs.filter(are_similar("text", "other_text", threshold)).select(
        "doc_id", "other_id"
    )
