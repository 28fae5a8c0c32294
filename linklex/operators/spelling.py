"""Find the most frequent word at edit distance 1 from each word, without pairwise comparison.

Words are joined on their single-character deletion variants, so the number of words per key is
bounded by the possible characters and insertion positions. Variants are never built as strings.
A variant's key is the XOR of the hashes of each character and its position, and two cumulative
XORs give the keys for all deletions of a word at once. The cost is linear in word length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    col,
    inline,
    lit,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from linklex.operators.numbering import number_rows
from linklex.operators.ranking import frequency_order
from linklex.operators.skew import join_skewed
from linklex.scratch import materialize

# A key is two independent 64-bit hashes, so the chance of a collision is negligible.
_HASH_HALVES = ("high", "low")


def suggest_spellings(counts: DataFrame, factor: int) -> DataFrame:
    """Return each ``word`` with a ``suggestion`` whose count is at least ``factor`` times ``cnt``.

    The suggestion is the most frequent word reachable by inserting, deleting or replacing one
    character, with ties broken in favor of the smaller word. The empty string is ignored.
    """
    if factor < 2:
        raise ValueError("factor must be at least 2")
    # Ids are assigned in order of preference, so the best candidate has the lowest id.
    non_empty = materialize(counts.filter(col("word") != "").select("word", "cnt"))
    words = materialize(number_rows(non_empty, frequency_order(), "id"))
    keys = materialize(_keys(words))
    word_keys = keys.filter(col("place").isNull())
    deletion_keys = keys.filter(col("place").isNotNull())

    substitutions = deletion_keys.withColumn(
        "best", F.min("id").over(Window.partitionBy(*_HASH_HALVES, "place"))
    )
    shorter = word_keys.select(*_HASH_HALVES, col("id").alias("shorter"))
    indels = deletion_keys.join(shorter, list(_HASH_HALVES)).selectExpr(
        "stack(2, id, shorter, shorter, id)"
    )
    best_matches = (
        substitutions.select("id", "best")
        .union(indels)
        .filter(col("best") < col("id"))
        .groupBy("id")
        .agg(F.min("best").alias("best"))
    )
    suggestions = words.toDF("best", "suggestion", "suggestion_cnt")
    return (
        join_skewed(materialize(best_matches.join(words, "id")), suggestions, ["best"])
        .filter(col("suggestion_cnt") >= factor * col("cnt"))
        .select("word", "cnt", "suggestion", "suggestion_cnt")
    )


def _keys(words: DataFrame) -> DataFrame:
    """Compute a hash key for each ``id`` with the character at each ``place`` deleted.

    The row with a null ``place`` holds the key of the full word.
    """
    word_window = Window.partitionBy("id").orderBy("place")
    prefix_frame = word_window.rowsBetween(Window.unboundedPreceding, 0)
    full_frame = word_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def hash_char(seed: str, shift: int = 0) -> Column:
        return xxhash64(lit(seed), "character", col("place") - shift)

    def hash_deletion(seed: str) -> Column:
        prefix_hash = (
            bit_xor(hash_char(seed)).over(prefix_frame).bitwiseXOR(hash_char(seed))
        )
        shifted_xor = bit_xor(hash_char(seed, 1))
        return prefix_hash.bitwiseXOR(shifted_xor.over(full_frame)).bitwiseXOR(
            shifted_xor.over(prefix_frame)
        )

    word_hashes = (
        bit_xor(hash_char(seed)).over(full_frame).alias(seed) for seed in _HASH_HALVES
    )
    word_key = struct(lit(None).cast("int").alias("place"), *word_hashes)
    deletion_key = struct(
        "place", *(hash_deletion(seed).alias(seed) for seed in _HASH_HALVES)
    )
    return (
        words.repartition("id")
        .select("id", posexplode(split("word", "")).alias("place", "character"))
        .select(
            "id",
            deletion_key.alias("hole"),
            when(col("place") == 0, word_key).alias("whole"),
        )
        .select("id", inline(array_compact(array("hole", "whole"))))
    )
