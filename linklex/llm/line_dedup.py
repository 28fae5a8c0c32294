"""Line-level deduplication of boilerplate such as menus, footers and licence notices."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    left,
    length,
    lit,
    md5,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    xxhash64,
)

from linklex.llm.documents import WHITE_SPACE
from linklex.operators.ranking import require_positive
from linklex.operators.skew import join_skewed
from linklex.scratch import materialize


def drop_duplicate_lines(
    docs: DataFrame, min_documents: int = 2, min_chars: int = 10
) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents, except from the lowest ``doc_id``.

    Texts are split on line feeds. Lines are compared by a 128-bit hash after trimming ASCII
    whitespace and lowercasing A to Z; lines shorter than ``min_chars`` are always kept. Returns one
    row per input row: ``doc_id``, the remaining ``text``, the original ``n_lines`` and
    ``n_dropped``.

    A null or empty text counts as one empty line. Lines repeated only within one document are kept.
    Rows with the same id count as one document. Rows with a null id keep all their lines and are
    not counted. Long texts are not truncated, and empty input gives an empty result. Only hashes
    and positions are shuffled per line; each text is shuffled once, by id.
    """
    require_positive(min_documents=min_documents)
    # The text hash distinguishes rows that share an id but have different texts.
    hashed_docs = docs.select(
        "doc_id", coalesce("text", lit("")).alias("text")
    ).withColumn("text_hash", xxhash64("text"))
    drop_positions = _find_positions_to_drop(
        hashed_docs.dropna(), min_documents, min_chars
    )
    all_positions = sequence(lit(0), size("lines") - 1)
    kept_lines = transform(
        array_except(all_positions, "dropped"), lambda i: get("lines", i)
    )
    return (
        hashed_docs.join(drop_positions, ["doc_id", "text_hash"], "left")
        .select(
            "doc_id",
            split("text", "\n").alias("lines"),
            coalesce("dropped", array()).alias("dropped"),
        )
        .select(
            "doc_id",
            array_join(kept_lines, "\n").alias("text"),
            size("lines").cast("bigint").alias("n_lines"),
            size("dropped").cast("bigint").alias("n_dropped"),
        )
    )


def _find_positions_to_drop(
    docs: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    line_hash = unhex(md5(translate("line", ascii_uppercase, ascii_lowercase)))
    lines = materialize(
        docs.select("doc_id", "text_hash", posexplode_outer(split("text", "\n")))
        .withColumn("line", btrim("col", lit(WHITE_SPACE)))
        .filter(length(left("line", lit(min_chars))) >= min_chars)
        .select("doc_id", "text_hash", "pos", line_hash.alias("line_hash"))
    )
    duplicate_lines = materialize(
        lines.groupBy("line_hash", "doc_id")
        .count()
        .groupBy("line_hash")
        .agg(
            count("*").alias("documents"),
            F.sum("count").alias("uses"),
            F.min("doc_id").alias("owner"),
        )
        .filter(col("documents") >= min_documents)
    )
    return (
        join_skewed(lines, duplicate_lines, ["line_hash"], size="uses")
        .filter(col("doc_id") != col("owner"))
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("pos").alias("dropped"))
    )
