"""Tests for line format parsing against a pure-Python reference parser."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from linklex.functions.records import link_line_status
from linklex.operators.counts import find_invalid_count_lines, parse_counts
from linklex.operators.links import parse_adjacency
from tests.awkward_site import EDGE_CASE_LINK_LINES
from tests.support import make_df, collect_rows


def parse_by_hand(line: str | None) -> tuple:
    raw = (line or "").encode()
    if not raw.strip():
        return "blank", None, None
    if b":" not in raw:
        return "no_colon", None, None
    source, targets = raw.split(b":")[:2]
    is_id = re.compile(rb"[+-]?[0-9]{1,18}").fullmatch
    if not is_id(source.strip()):
        return "bad_source", None, None
    if not all(map(is_id, targets.split())):
        return "bad_target", None, None
    return "ok", int(source), [int(target) for target in targets.split()]


def parse_with_spark(spark, lines: list[str | None]) -> list[tuple]:
    lines_df = make_df(spark, list(enumerate(lines)), "line_no bigint, text string")
    parsed = {row[0]: row[1:] for row in collect_rows(parse_adjacency(lines_df))}
    statuses = sorted(
        collect_rows(lines_df.select("line_no", link_line_status(col("text"))))
    )
    return [
        (status, *parsed.get(line_no, (None, None))) for line_no, status in statuses
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_case_link_lines_match_reference_parser(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    assert parse_with_spark(spark, EDGE_CASE_LINK_LINES) == list(
        map(parse_by_hand, EDGE_CASE_LINK_LINES)
    )


_LINE_FRAGMENTS = st.sampled_from(
    [*"0123 \t\r\n\x0b+-:x\xa0", "1: ", " 7", "123456789"]
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(_LINE_FRAGMENTS, max_size=8).map("".join), min_size=60, max_size=60
    )
)
def test_random_link_lines_match_reference_parser(session, lines):
    assert parse_with_spark(session, lines) == list(map(parse_by_hand, lines))


def test_strict_parsing_skips_blank_lines_only(spark):
    def parse(*lines):
        return collect_rows(
            parse_adjacency(
                make_df(spark, list(zip(lines)), "text string"), strict=True
            )
        )

    assert parse("1: 2", " ", None) == [(1, [2])]
    with pytest.raises(PySparkException, match="invalid link line: 1 2"):
        parse("1: 2", "1 2")


def test_parses_line_with_many_targets(spark):
    line = "1: " + " ".join(map(str, range(300_000)))
    assert parse_with_spark(spark, [line, line + " x"]) == [
        ("ok", 1, list(range(300_000))),
        ("bad_target", None, None),
    ]


def test_count_lines_are_classified_as_valid_invalid_or_blank(spark):
    valid = {
        "a b\t007": ("a b", 7),
        "\t0": ("", 0),
        '"q\t999999999999': ('"q', 10**12 - 1),
    }
    invalid = [
        "a",
        "a\t",
        "a\t-1",
        "a\t1.0",
        "a\t1\t2",
        "a\t1 ",
        "a\t1\n",
        "a\t1234567890123",
    ]
    lines_df = make_df(
        spark, [(line,) for line in [*valid, *invalid, "", " ", None]], "text string"
    )
    assert collect_rows(parse_counts(lines_df)) == list(valid.values())
    assert [
        line for (line,) in collect_rows(find_invalid_count_lines(lines_df))
    ] == invalid
