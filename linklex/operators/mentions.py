"""Find names that occur within other names, without enumerating all word n-grams.

Only *windows* of 1, 2, 4, ... words are hashed, each from the hashes of its two halves (Karp,
Miller and Rosenberg, 1972). Any n-gram is then identified by its length and the hashes of its
longest prefix and suffix windows (``head`` and ``tail``). An n-gram is a candidate only if some
name has the same prefix hash and length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    concat,
    element_at,
    greatest,
    length,
    lit,
    max_by,
    md5,
    min_by,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    transform,
    unhex,
    zip_with,
)

from linklex.operators.skew import join_skewed
from linklex.scratch import materialize

_NAME_KEY_COLUMNS = ["n_words", "head", "tail"]


def find_mentions(names: DataFrame) -> DataFrame:
    """Find pages ``src`` whose ``words`` contain those of another page, ``dst``, contiguously.

    ``names`` has one row per ``page_id``. A name shared by several pages can mention others but is
    never matched as ``dst``. The first occurrence starts at the 1-based ``pos`` and has length
    ``n_words``.
    """
    windows = materialize(_build_word_windows(names))
    is_prefix = col("pos") == 1
    is_suffix = col("room") == col("width")
    unique_names = materialize(
        windows.withColumn("n_words", col("pos") + col("room") - 1)
        .filter((2 * col("width") > col("n_words")) & (is_prefix | is_suffix))
        .groupBy("src", "n_words")
        .agg(min_by("key", "pos").alias("head"), max_by("key", "pos").alias("tail"))
        .groupBy(*_NAME_KEY_COLUMNS)
        .agg(F.max("src").alias("dst"), F.count("*").alias("pages"))
        .filter(col("pages") == 1)
    )

    prefixes = unique_names.select("head", "n_words").distinct()
    candidates = materialize(
        join_skewed(windows.withColumnRenamed("key", "head"), prefixes, ["head"])
        .filter(col("n_words") + is_prefix.cast("int") <= col("room"))
        .withColumn("tail_pos", col("pos") + col("n_words") - col("width"))
        .join(
            windows.toDF("src", "width", "tail_pos", "_", "tail"),
            ["src", "width", "tail_pos"],
        )
        .select("src", "pos", *_NAME_KEY_COLUMNS)
    )
    return (
        join_skewed(candidates, unique_names, _NAME_KEY_COLUMNS)
        .groupBy("src", "dst")
        .agg(F.min("pos").alias("pos"), F.max("n_words").alias("n_words"))
    )


def _build_word_windows(names: DataFrame) -> DataFrame:
    """Return each window's ``src``, ``width``, ``pos``, ``room`` and hash ``key``.

    ``room`` is the number of words from ``pos`` to the end of the name, inclusive.
    """

    def hash_bytes(content: Column) -> Column:
        return unhex(md5(content))

    def append_next_level(levels: Column, level: Column) -> Column:
        keys = element_at(levels, -1)
        half_width = F.pow(2, level).cast("int")
        count = greatest(size(keys) - half_width, lit(0))
        halves = F.slice(keys, 1, count), F.slice(keys, half_width + 1, count)
        return array_append(
            levels, zip_with(*halves, lambda a, b: hash_bytes(concat(a, b)))
        )

    word_hashes = array(
        transform("words", lambda word: hash_bytes(word.cast("binary")))
    )
    level_indices = sequence(lit(0), length(F.bin(size("words"))) - 1)
    by_level = posexplode_outer(
        aggregate(level_indices, word_hashes, append_next_level)
    )
    return (
        names.select(
            "page_id", size("words").alias("n_words"), by_level.alias("level", "keys")
        )
        .select(
            "page_id", "n_words", "level", posexplode("keys").alias("before", "key")
        )
        .selectExpr(
            "page_id", "shiftleft(1, level)", "before + 1", "n_words - before", "key"
        )
        .toDF("src", "width", "pos", "room", "key")
    )
