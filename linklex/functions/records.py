"""Parsing and validation of ``source: target target ...`` and ``key<TAB>count`` lines.

These expressions never raise on malformed input, regardless of ``spark.sql.ansi.enabled``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract_all,
    split_part,
    substring_index,
    when,
)

# Eighteen digits always fit in a bigint. Possessive quantifiers let the regex engine match a line
# with millions of targets iteratively instead of overflowing its stack.
_ID_PATTERN = r"[+-]?+[0-9]{1,18}+"
_SOURCE_PATTERN = rf"\A\s*+{_ID_PATTERN}\s*+:"
_LINK_LINE_PATTERN = (
    rf"{_SOURCE_PATTERN}\s*+(?:{_ID_PATTERN}(?:\s++{_ID_PATTERN})*+\s*+)?+(?::|\z)"
)

# In saved run output, a longer count indicates corruption. Elsewhere a count may be any bigint.
SAVED_COUNT_DIGITS, BIGINT_DIGITS = 12, 19


def is_blank(line: Column) -> Column:
    """Return whether a line is null, empty or only ASCII whitespace."""
    return line.isNull() | ~line.rlike(r"\S")


def parse_id(text: Column) -> Column:
    """Parse ``text`` as a page id, returning null if it is invalid."""
    return when(text.rlike(rf"\A{_ID_PATTERN}\z"), text.try_cast("bigint"))


def is_link_line(line: Column) -> Column:
    """Return whether a line matches ``source: targets``, ignoring text after a second colon."""
    return line.rlike(_LINK_LINE_PATTERN)


def link_line_status(line: Column) -> Column:
    """Return ``ok`` or the first error: ``blank``, ``no_colon``, ``bad_source``, ``bad_target``."""
    return (
        when(is_link_line(line), "ok")
        .when(is_blank(line), "blank")
        .when(~line.contains(":"), "no_colon")
        .when(~line.rlike(_SOURCE_PATTERN), "bad_source")
        .otherwise("bad_target")
    )


def link_source(line: Column) -> Column:
    """Extract the source id from a valid link line."""
    return substring_index(line, ":", 1).try_cast("bigint")


def link_targets(line: Column) -> Column:
    """Extract the target ids from a valid link line, preserving order and duplicates."""
    targets_text = split_part(line, lit(":"), lit(2))
    return regexp_extract_all(targets_text, lit(r"\S+"), 0).try_cast("array<bigint>")


def is_count_line(line: Column, max_digits: int = SAVED_COUNT_DIGITS) -> Column:
    """Return whether a line is an optional key, a tab and a bigint of up to ``max_digits``."""
    is_well_formed = line.rlike(rf"\A[^\t]*+\t[0-9]{{1,{max_digits}}}\z")
    return is_well_formed & count_value(line).isNotNull()


def count_key(line: Column) -> Column:
    """Extract the raw key from a valid count line."""
    return substring_index(line, "\t", 1)


def count_value(line: Column) -> Column:
    """Extract the count from a valid count line."""
    return substring_index(line, "\t", -1).try_cast("bigint")
