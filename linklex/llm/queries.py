"""Corpus-level queries that run each operator given a Spark session and a data directory.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``) and ``labels.parquet``
(``doc_id``, ``quality``). Long outputs are returned as hashes; call the operators for the full text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    size,
)

from linklex.llm.byte_pairs import encode_and_decode
from linklex.llm.crf import LinearChainCRF
from linklex.llm.digest_index import DigestIndex, digest_documents
from linklex.llm.fingerprints import group_by_edit_distance
from linklex.llm.language import LanguageProfiles, fit_profiles, identify_language
from linklex.llm.line_dedup import drop_duplicate_lines
from linklex.llm.near_dedup import group_near_duplicates
from linklex.llm.packing import chunk_documents, pack_pieces
from linklex.llm.quality import score_quality, fit_quality_model
from linklex.llm.shingles import SimilarityThreshold
from linklex.llm.token_counts import token_summary
from linklex.llm.vocabulary import Vocabulary, resolve_tokenizer_file
from linklex.scratch import new_scratch_path
from linklex.sources.tables import get_table_path

CONTEXT_TOKENS = 1024
MIN_QUALITY = 0.3


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with all its columns."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,257-token byte-level vocabulary used for token counting and packing."""
    return Vocabulary.from_tokenizer_json(
        resolve_tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% evaluation split, which is excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_language_profiles(docs_df: DataFrame) -> LanguageProfiles:
    """Fit language profiles on the training split."""
    return fit_profiles(docs_df.filter(~is_held_out()))


def train_quality_model(docs_df: DataFrame, data_dir: str) -> LinearChainCRF:
    """Fit the quality model on the training split of the labels in ``data_dir``."""
    labels_df = docs_df.sparkSession.read.parquet(get_table_path(data_dir, "labels"))
    return fit_quality_model(docs_df, labels_df.filter(~is_held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language as ``doc_id``, ``held_out``, ``lang_pred`` and ``score``."""
    docs_df = read_corpus(spark, data_dir)
    predictions_df = docs_df.select(
        "doc_id",
        identify_language("text", train_language_profiles(docs_df)).alias("best"),
    )
    lang_pred = col("best.lang").alias("lang_pred")
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), lang_pred, "best.score"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's ``n_bytes``, ``n_tokens`` and ``over_limit`` flag.

    ``fitting_chars`` is the length of the longest prefix that fits in the context window.
    """
    summary = token_summary(
        "text", load_standard_vocabulary(tokenizer_dir), [CONTEXT_TOKENS]
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return (
        read_corpus(spark, data_dir)
        .select("doc_id", n_bytes.alias("n_bytes"), summary.alias("tokens"))
        .select(
            "doc_id",
            "n_bytes",
            "tokens.n_tokens",
            (col("tokens.n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
            col("tokens.fitting_chars")[0].alias("fitting_chars"),
        )
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's ``n_tokens`` and SHA-256 hashes of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_rank_file(
        resolve_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    joined_ids = array_join(col("coded.ids").cast("array<string>"), " ")
    return (
        read_corpus(spark, data_dir)
        .select("doc_id", encode_and_decode("text", vocabulary).alias("coded"))
        .select(
            "doc_id",
            size("coded.ids").cast("bigint").alias("n_tokens"),
            sha2(joined_ids, 256).alias("ids_sha256"),
            sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, ``held_out``, quality ``score`` and ``predicted`` label."""
    docs_df = read_corpus(spark, data_dir)
    score = score_quality("text", train_quality_model(docs_df, data_dir))["score"]
    scored_df = docs_df.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, returning ``n_lines``, ``n_dropped`` and the remaining text's SHA-256."""
    return drop_duplicate_lines(read_corpus(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Return each document's ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The corpus is added as one batch to the digest index at ``index_path`` (a new index by default).
    """
    digests_df = digest_documents(read_corpus(spark, data_dir))
    results_df = DigestIndex(spark, index_path or new_scratch_path(spark, "index")).add(
        digests_df
    )
    hex_digest = lower(F.hex("digest")).alias("text_sha256")
    return results_df.select("doc_id", "keep_id", "group_size", "kept", hex_digest)


def near_duplicates(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Group near-duplicate documents, returning ``n_shingles``, ``component_id`` and ``kept``."""
    return group_near_duplicates(
        read_corpus(spark, data_dir), SimilarityThreshold(percent)
    ).drop("text_hash")


def edit_distance_duplicates(
    spark: SparkSession, data_dir: str, max_edits: int = 32
) -> DataFrame:
    """Group documents by edit distance, returning each ``fingerprint`` and ``component_id``."""
    return group_by_edit_distance(read_corpus(spark, data_dir), max_edits=max_edits)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token ids' CRC-32."""
    vocabulary = load_standard_vocabulary(tokenizer_dir)
    chunks_df = chunk_documents(
        read_corpus(spark, data_dir), vocabulary, CONTEXT_TOKENS
    ).select("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(chunks_df, CONTEXT_TOKENS)
