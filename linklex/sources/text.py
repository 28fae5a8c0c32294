"""Read and write line-oriented text files: corpora, lookup files and ``key<TAB>value`` results.

Any path may be a file or a directory. Compression is detected from the file extension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
)

from linklex import filesystem
from linklex.functions import records
from linklex.functions.text import trim_padding
from linklex.sources.tables import write_table

MAX_DELIMITER_BYTES = 64 * 1024

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def _is_numeric(key_type: str) -> bool:
    if key_type not in ("string", "bigint"):
        raise ValueError(f"key_type must be 'string' or 'bigint', not {key_type!r}")
    return key_type == "bigint"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``text`` row per line. LF, CR and CRLF are all treated as line endings."""
    return spark.read.schema("text string").text(path)


def read_counts(
    spark: SparkSession,
    path: str,
    key_type: str = "string",
    strict: bool = False,
    rejected: str | None = None,
) -> DataFrame:
    """Parse ``key<TAB>count`` lines into ``key`` and ``cnt``. Keys are words or page ids.

    A count must be a non-negative bigint. Blank lines are ignored. Malformed lines are skipped, or
    fail the job if ``strict`` is set. If ``rejected`` is given, they are also written to a Parquet
    table at that path.
    """
    lines = read_lines(spark, path)
    line = col("text")
    key = records.count_key(line)
    if _is_numeric(key_type):
        key = when(key.rlike(r"\A[+-]?[0-9]+\z"), key.try_cast("bigint"))
    is_valid = records.is_count_line(line, records.BIGINT_DIGITS) & key.isNotNull()
    if rejected:
        write_table(lines.filter(~is_valid & ~records.is_blank(line)), rejected)
    if strict:
        parse_error = raise_error(concat(lit(f"not a count line in {path}: "), line))
        is_valid = (
            when(is_valid, True)
            .when(records.is_blank(line), False)
            .otherwise(parse_error)
        )
    return lines.filter(is_valid).select(
        key.alias("key"), records.count_value(line).alias("cnt")
    )


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of previous runs from ``run_no=N`` partitions as ``run_no`` and ``text``.

    Only LF is treated as a line ending, matching the files written by :func:`write_pairs`.
    """
    lines = spark.read.text(path, lineSep="\n")
    run_no = col("run_no") if lines.inputFiles() else lit(None)
    return lines.select(
        col("value").alias("text"), run_no.cast("bigint").alias("run_no")
    )


def read_lookup(spark: SparkSession, path: str, key_type: str = "string") -> DataFrame:
    """Read a lookup file with one ``key`` per line.

    String keys are read verbatim, so an empty line yields the empty string. For numeric ids,
    padding is trimmed and blank lines are skipped, but any malformed line fails the job.
    """
    lines = read_lines(spark, path)
    line = col("text")
    if not _is_numeric(key_type):
        return lines.select(line.alias("key"))
    page_id = when(
        line.rlike(r"\A\s*[+-]?[0-9]+\s*\z"), trim_padding(line).try_cast("bigint")
    )
    parse_error = raise_error(concat(lit(f"not a page id in {path}: "), line))
    return lines.filter(~records.is_blank(line)).select(
        coalesce(page_id, parse_error).alias("key")
    )


def read_delimiters(spark: SparkSession, path: str) -> str:
    """Read a small delimiter file without trimming, since it usually includes space and tab."""
    if filesystem.size_in_bytes(spark, path) > MAX_DELIMITER_BYTES:
        raise ValueError(f"{path} is too large to be a list of delimiters")
    contents = spark.read.text(path, wholetext=True).collect()
    return "".join(content.value.removeprefix(_BYTE_ORDER_MARK) for content in contents)


def write_lines(
    df: DataFrame, line: Column, path: str, mode: str = "overwrite"
) -> None:
    """Write one line per row and one file per partition, without header or quoting.

    Readers strip a leading U+FEFF from a file as a byte order mark (BOM). If a file's first line
    starts with that character, an extra BOM is prepended to preserve it.
    """
    if mode == "overwrite":
        filesystem.require_safe_to_overwrite(df.sparkSession, path)
    lines = df.select(
        coalesce(line, lit("")).alias("text"),
        monotonically_increasing_id().alias("serial"),
    )
    # The lower 33 bits of monotonically_increasing_id are the row index within the partition.
    needs_bom = (col("serial") % (1 << 33) == 0) & col("text").startswith(
        _BYTE_ORDER_MARK
    )
    prefix = when(needs_bom, _BYTE_ORDER_MARK).otherwise("")
    lines.select(concat(prefix, "text").alias("text")).write.mode(mode).text(path)


def write_pairs(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a two-column DataFrame as ``key<TAB>value`` lines."""
    key, value = df.columns
    line = concat_ws("\t", col(key).cast("string"), col(value).cast("string"))
    write_lines(df, line, path, mode)


def write_keys(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a single-column DataFrame with one value per line."""
    (key,) = df.columns
    write_lines(df, col(key).cast("string"), path, mode)
