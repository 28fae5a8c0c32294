"""Preprocessing pipeline from raw documents to packed training sequences.

Each stage takes a session, the output of the previous stage, and the data directory. All stages
except the last preserve the input columns, regardless of their names. No stage truncates long
texts, and empty input produces empty output.

Stages that send text to Python workers configure a small Arrow batch size on the session, unless
one is already set. The setting must persist after the call because results are evaluated lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklex.llm import queries
from linklex.llm.batches import configure_small_arrow_batches
from linklex.llm.digest_index import DigestIndex
from linklex.llm.language import filter_known_languages
from linklex.llm.near_dedup import drop_near_duplicates
from linklex.llm.packing import chunk_documents, pack_pieces
from linklex.llm.quality import filter_by_quality
from linklex.llm.shingles import SimilarityThreshold
from linklex.scratch import Checkpoint, new_scratch_path, scratch_scope


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's languages.

    Null and empty texts are dropped. Rows without ``lang`` or ``doc_id`` are excluded from training
    but still classified. Duplicate rows are kept or dropped together, even if languages tie.
    """
    configure_small_arrow_batches(spark)
    return filter_known_languages(docs, queries.train_language_profiles(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with mostly low-quality lines, using a model trained on ``sf_dir``'s labels.

    Null and empty texts score 0 and are dropped; the threshold is inclusive. Rows without an id or
    a label are still scored, and duplicate rows are kept or dropped together.
    """
    configure_small_arrow_batches(spark)
    return filter_by_quality(
        docs, queries.train_quality_model(docs, sf_dir), queries.MIN_QUALITY
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace.

    Keeps the longest document, breaking ties by smallest id (nulls last). Null, empty and blank
    texts are treated as equal. Duplicate rows are reduced to one.
    """
    return DigestIndex(spark, new_scratch_path(spark, "index")).keep_new(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles.

    Matches are clustered transitively, and the smallest id in each cluster is kept. Null, empty and
    blank texts never match and are kept. A row without an id is dropped only if another document
    has exactly the same shingles. Duplicate rows are reduced to one.
    """
    configure_small_arrow_batches(spark)
    return drop_near_duplicates(docs, SimilarityThreshold(percent=80, width=5))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ``ids``, ``sequence_id`` and ``offset``.

    A null or empty text yields only the end token. All rows are packed, including duplicates and
    rows without an id. Chunks of equal length are placed in id order.
    """
    configure_small_arrow_batches(spark)
    chunks = chunk_documents(
        docs, queries.load_standard_vocabulary(), queries.CONTEXT_TOKENS
    )
    return pack_pieces(chunks, queries.CONTEXT_TOKENS)


STAGES = [
    ("language_id", filter_languages),
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing after each stage."""
    docs = queries.read_corpus(spark, sf_dir)
    checkpoint = Checkpoint()
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = checkpoint.save(stage(spark, docs, sf_dir))
    return docs
