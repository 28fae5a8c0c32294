"""Tests for the text file readers and writers."""

from __future__ import annotations

import gzip

import pytest
from pyspark.errors import PySparkException

from linklex import read_counts, read_lines, read_lookup, write_keys, write_pairs
from linklex.sources.text import read_delimiters
from tests.support import make_df, read_part_lines, collect_rows

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


def test_read_lines_handles_mixed_line_endings_and_gzip(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(f"{BOM}one\r\ntwo\rthree\n\nfour".encode())
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"five\n"))
    lines = sorted(line for (line,) in collect_rows(read_lines(spark, str(tmp_path))))
    assert lines == ["", "five", "four", "one", "three", "two"]


def test_pairs_round_trip_unchanged(spark, tmp_path):
    pairs = [
        (f"{BOM}first", 1),
        ("", 2),
        ('"quoted"', 3),
        (" padded ", 2**35),
        (f"{BOM}later", 5),
    ]
    write_pairs(
        make_df(spark, pairs, "word string, cnt bigint").coalesce(1), str(tmp_path)
    )
    assert read_part_lines(tmp_path) == [[f"{word}\t{cnt}" for word, cnt in pairs]]
    assert collect_rows(read_counts(spark, str(tmp_path))) == pairs


def test_read_counts_with_numeric_keys_skips_malformed_lines(spark, tmp_path):
    (tmp_path / "counts").write_text("03\t1\n-4\t2\nword\t3\n5\n")
    assert collect_rows(read_counts(spark, str(tmp_path), "bigint")) == [
        (3, 1),
        (-4, 2),
    ]


def test_keys_are_written_without_a_tab(spark, tmp_path):
    write_keys(
        make_df(spark, [(7,), (-2,)], "page_id bigint").coalesce(1), str(tmp_path)
    )
    assert read_part_lines(tmp_path) == [["7", "-2"]]


def test_word_lookup_preserves_whitespace(spark, tmp_path):
    (tmp_path / "words").write_text("The\n of\n\nlast")
    assert collect_rows(read_lookup(spark, str(tmp_path))) == [
        ("The",),
        (" of",),
        ("",),
        ("last",),
    ]


def test_id_lookup_allows_padding_and_rejects_non_integers(spark, tmp_path):
    (tmp_path / "good").write_text(f"03\n\n 5\t\n{2**63 - 1}")
    (tmp_path / "bad").write_text("3\n4.5\n")
    valid_df = read_lookup(spark, str(tmp_path / "good"), "bigint")
    assert collect_rows(valid_df) == [(3,), (5,), (2**63 - 1,)]
    with pytest.raises(PySparkException, match="not a page id"):
        read_lookup(spark, str(tmp_path / "bad"), "bigint").collect()


def test_read_delimiters_preserves_leading_whitespace_and_rejects_oversized_files(
    spark, tmp_path
):
    (tmp_path / "short").write_text(f"{BOM} \t,;", encoding="utf-8")
    (tmp_path / "long").write_text("," * 100_000)
    assert read_delimiters(spark, str(tmp_path / "short")) == " \t,;"
    with pytest.raises(ValueError, match="too large"):
        read_delimiters(spark, str(tmp_path / "long"))


def test_bigint_boundary_values_round_trip(spark, tmp_path):
    pairs = [(2**63 - 1, 2**63 - 1), (-(2**63), 10**12)]
    write_pairs(
        make_df(spark, pairs, "page_id bigint, cnt bigint").coalesce(1), str(tmp_path)
    )
    assert (
        collect_rows(read_counts(spark, str(tmp_path), "bigint", strict=True)) == pairs
    )


def test_malformed_count_lines_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    # Two of these lines are intentionally malformed.
    (tmp_path / "counts").write_text(f"a\t1\n\nb\t{2**63}\nno tab\n")
    path = str(tmp_path / "counts")
    rejected_path = str(tmp_path / "rejected")
    assert collect_rows(read_counts(spark, path, rejected=rejected_path)) == [("a", 1)]
    assert collect_rows(spark.read.parquet(rejected_path)) == [
        (f"b\t{2**63}",),
        ("no tab",),
    ]
    with pytest.raises(PySparkException, match="not a count line"):
        read_counts(spark, path, strict=True).collect()
