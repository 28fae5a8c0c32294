"""File-based versions of the core jobs, which read input files and write a text output directory.

Every job overwrites its previous output, complete or partial, but rejects a directory that contains
other files or overlaps one of its inputs. Malformed lines are quarantined in the output's
``_rejected`` directory, which readers skip because of the leading underscore. ``_SUCCESS`` is
created only after both the result and the rejected lines are written.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linklex import filesystem
from linklex.functions.lexicon import DELIMITERS, STOP_WORDS
from linklex.jobs import links, words
from linklex.operators.counts import sum_counts, find_invalid_count_lines, parse_counts
from linklex.operators.links import find_invalid_link_lines, parse_adjacency
from linklex.operators.numbering import lines_numbered_in_place
from linklex.operators.ranking import sort_by_key, top_n_per_group
from linklex.operators.sampling import sample_positions, take_rows
from linklex.operators.tokens import StopWords
from linklex.session import overriding
from linklex.sources.tables import write_table
from linklex.sources.text import (
    read_delimiters,
    read_lines,
    read_lookup,
    read_runs,
    write_keys,
    write_pairs,
)

REJECTED = "_rejected"


class InvalidLineError(ValueError):
    """Raised in strict mode when a non-blank input line is invalid."""


def require_no_path_overlap(
    spark: SparkSession, output: str, *inputs: str | None
) -> None:
    """Raise ``ValueError`` if overwriting ``output`` would delete or modify one of the inputs."""
    for path in filter(None, inputs):
        if filesystem.overlap(spark, output, path):
            raise ValueError(f"the output {output} overlaps the input {path}")


def _load_stop_words(spark: SparkSession, path: str | None) -> StopWords:
    return read_lookup(spark, path).toDF("word") if path else STOP_WORDS


def _load_title_inputs(
    spark: SparkSession,
    source: str,
    output: str,
    stop_words: str | None,
    delimiters: str | None,
) -> tuple[DataFrame, StopWords, str]:
    require_no_path_overlap(spark, output, source, stop_words, delimiters)
    delimiter_chars = read_delimiters(spark, delimiters) if delimiters else DELIMITERS
    return (
        read_lines(spark, source),
        _load_stop_words(spark, stop_words),
        delimiter_chars,
    )


@contextmanager
def _defer_success_marker(spark: SparkSession, output: str) -> Iterator[None]:
    """Defer the output's ``_SUCCESS`` marker until all writes in the block have completed."""
    with overriding(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        yield
    filesystem.create_marker(spark, f"{output}/_SUCCESS")


@contextmanager
def _open_link_dump(
    spark: SparkSession, source: str, output: str, strict: bool
) -> Iterator[DataFrame]:
    """Yield the parsed link dump, then write its invalid lines to ``_rejected``.

    In strict mode, an invalid line raises :class:`InvalidLineError` up front instead.
    """
    require_no_path_overlap(spark, output, source)
    lines = read_lines(spark, source)
    invalid_lines = find_invalid_link_lines(
        lines.withColumn("file", col("_metadata.file_path"))
    )
    if strict and (first_invalid := invalid_lines.first()):
        raise InvalidLineError(
            f"{first_invalid.status} in {first_invalid.file}: {first_invalid.text!r}"
        )
    with _defer_success_marker(spark, output):
        yield parse_adjacency(lines)
        if not strict:
            write_table(invalid_lines, f"{output}/{REJECTED}")


def word_count(spark: SparkSession, source: str, output: str) -> None:
    """Write a corpus's raw token counts as ``word<TAB>count`` lines, each file sorted by word."""
    require_no_path_overlap(spark, output, source)
    write_pairs(
        sort_by_key(words.word_count(read_lines(spark, source)), "word"), output
    )


def title_count(
    spark: SparkSession,
    source: str,
    output: str,
    stop_words: str | None = None,
    delimiters: str | None = None,
) -> None:
    """Write title word counts as ``word<TAB>count`` lines, each file sorted by word."""
    inputs = _load_title_inputs(spark, source, output, stop_words, delimiters)
    write_pairs(sort_by_key(words.title_count(*inputs), "word"), output)


def top_titles(
    spark: SparkSession,
    source: str,
    output: str,
    stop_words: str | None = None,
    delimiters: str | None = None,
    n: int = 10,
) -> None:
    """Write the top ``n`` title words to one file of ``word<TAB>count`` lines, sorted ascending."""
    inputs = _load_title_inputs(spark, source, output, stop_words, delimiters)
    write_pairs(words.top_titles(*inputs, n), output)


def top_words_cased(spark: SparkSession, source: str, output: str, n: int = 10) -> None:
    """Write the top ``n`` case-sensitive title tokens to one file, sorted ascending."""
    require_no_path_overlap(spark, output, source)
    write_pairs(words.top_words_cased(read_lines(spark, source), n), output)


def top_title_statistics(
    spark: SparkSession,
    source: str,
    output: str,
    stop_words: str | None = None,
    delimiters: str | None = None,
    n: int = 10,
) -> None:
    """Write statistics of the top ``n`` title word counts as five ``stat<TAB>value`` lines."""
    inputs = _load_title_inputs(spark, source, output, stop_words, delimiters)
    write_pairs(words.top_title_statistics(*inputs, n), output)


def sampled_top_words(
    spark: SparkSession,
    source: str,
    output: str,
    seed: str,
    stop_words: str | None = None,
    draws: int = 10_000,
    n: int = 20,
) -> None:
    """Write the top ``n`` words of a seeded sample of lines, in descending order of frequency."""
    require_no_path_overlap(spark, output, source, stop_words)
    with lines_numbered_in_place(read_lines(spark, source)) as (lines, num_lines):
        sampled_lines = take_rows(
            lines, sample_positions(spark, seed, draws, num_lines)
        )
        top_words = words.top_weighted_words(
            sampled_lines, _load_stop_words(spark, stop_words), n
        )
        write_keys(top_words.select("word"), output)


def orphan_pages(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> None:
    """Write the pages of a link dump that have no incoming links, each file sorted numerically."""
    with _open_link_dump(spark, source, output, strict) as adjacency:
        write_keys(sort_by_key(links.orphan_pages(adjacency), "page_id"), output)


def top_popular_links(
    spark: SparkSession, source: str, output: str, n: int = 10, strict: bool = False
) -> None:
    """Write the ``n`` most linked pages to one file of ``page<TAB>count`` lines, sorted ascending."""
    with _open_link_dump(spark, source, output, strict) as adjacency:
        write_pairs(links.top_popular_links(adjacency, n), output)


def popularity_league(
    spark: SparkSession, source: str, output: str, league: str, strict: bool = False
) -> None:
    """Rank league pages by in-degree into one file of ``page<TAB>rank`` lines, sorted ascending."""
    require_no_path_overlap(spark, output, league)
    members = read_lookup(spark, league, "bigint").toDF("page_id")
    with _open_link_dump(spark, source, output, strict) as adjacency:
        ranks = links.popularity_league(adjacency, members)
        write_pairs(
            ranks.repartition(1).sortWithinPartitions("rank", "page_id"), output
        )


def top_saved_words(spark: SparkSession, source: str, output: str, n: int = 10) -> None:
    """Write the top ``n`` words from each previous run's count files to a Parquet table.

    ``source`` holds one ``run_no=N`` partition per run. Counts for duplicate keys are summed.
    """
    require_no_path_overlap(spark, output, source)
    lines = read_runs(spark, source)
    totals = sum_counts(parse_counts(lines), "run_no", col("key").alias("word"))
    with _defer_success_marker(spark, output):
        write_table(top_n_per_group(totals, ["run_no"], "word", n), output)
        write_table(find_invalid_count_lines(lines), f"{output}/{REJECTED}")
