"""Column expressions for tokenizing and normalizing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    lit,
    lower,
    regexp_extract_all,
    substring,
    when,
)

# Characters removed by trimming: control characters and space, U+0000 to U+0020.
PADDING_CHARS = "".join(map(chr, range(0x21)))


def split_on_delimiters(text: Column | str, delimiters: str) -> Column:
    """Split text into non-empty tokens on line breaks and any of the literal ``delimiters``."""
    escaped = "".join(
        f"\\x{{{ord(char):X}}}" for char in sorted({*delimiters, "\n", "\r"})
    )
    return regexp_extract_all(text, lit(f"[^{escaped}]+"), 0)


def trim_padding(token: Column | str) -> Column:
    """Strip spaces and control characters from both ends."""
    token = col(token) if isinstance(token, str) else token
    # Few tokens are padded, and checking the first and last byte is much cheaper than btrim.
    is_padded = (token < "!") | (substring(token.cast("binary"), -1, 1) < lit(b"!"))
    return when(is_padded, btrim(token, lit(PADDING_CHARS))).otherwise(token)


def normalize(token: Column | str) -> Column:
    """Trim and lowercase a token. The result may be empty."""
    return lower(trim_padding(token))


def join_ids(ids: Column) -> Column:
    """Format an array of ids as a space-separated string of decimal integers."""
    return array_join(ids.cast("array<string>"), " ")
