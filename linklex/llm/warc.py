"""Reading and writing WARC files (ISO 28500) on any file system that Spark supports.

A *record* is a row with ``headers``, the verbatim header text including the version line, and
``block``, the content as bytes.
"""

from __future__ import annotations

import gzip
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, nullif, regexp_extract

from linklex import filesystem
from linklex.llm.batches import apply_in_slices
from linklex.llm.warc_framing import BLANK_LINE, read_records

VERSION = "WARC/1.1"


def get_header(name: str, headers: Column | str = "headers") -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null."""
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return nullif(regexp_extract(headers, pattern, 1), lit(""))


def parse_fields(header: str) -> tuple[str, list[tuple[str, str]]]:
    """Parse a WARC or HTTP header into its start line and ordered fields, keeping duplicates."""
    start_line, *lines = re.sub(r"\r?\n[ \t]+", " ", header).split("\n")
    fields = (line.partition(":") for line in lines)
    return start_line.strip(), [
        (name.strip(), value.strip()) for name, colon, value in fields if colon
    ]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or ``.gz`` WARC files into ``file``, ``headers``, ``block`` and ``fault``.

    Files are streamed rather than loaded whole, and uncompressed files are split across tasks. This
    call eagerly scans them once to find records that embed other records, so the result does not
    depend on the split size.

    Corruption affects only the record it occurs in, and nothing is dropped silently. A record that
    does not match its declared length gets the fault ``bad_length``, and reading resumes at the
    next header. Data that is not a record gets ``bad_header``. The only undetected case is a wrong
    length that points exactly to the end of a later record, since it looks like an embedded record;
    the block digest reveals it.
    """
    return read_records(spark, path)


def write_warc(records: DataFrame, path: str, compress: bool = False) -> None:
    """Write records to a new directory, one WARC file per partition.

    With ``compress`` the files are ``.warc.gz`` and each record is a separate gzip member, so a
    reader can start at any record. A null block is written as empty. Rows with null headers are
    skipped.
    """
    record = concat(
        col("headers").cast("binary"), lit(BLANK_LINE), coalesce("block", lit(b""))
    )
    records = records.filter(col("headers").isNotNull())
    if compress:
        _write_gzip_members(records, record, path)
    else:
        texts = records.select(record.cast("string"))
        texts.write.text(path, compression="none", lineSep=BLANK_LINE.decode())


def _to_gzip_members(records: pa.Array) -> pa.Array:
    """Gzip each record, omitting the final zero byte that the text writer adds as its separator.

    A member ends with the most significant byte of its uncompressed size. From 16 MiB on that byte
    is nonzero, so an empty member is appended to provide the zero.
    """
    members = (
        gzip.compress(record + BLANK_LINE, 6, mtime=0) for record in records.to_pylist()
    )
    empty_member = gzip.compress(b"", mtime=0)
    return pa.array(
        [(member + empty_member if member[-1] else member)[:-1] for member in members],
        pa.binary(),
    )


def _write_gzip_members(records: DataFrame, record: Column, path: str) -> None:
    spark = records.sparkSession
    members = apply_in_slices(record, lambda: _to_gzip_members, "binary").cast("string")
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    records.select(members).write.options(**no_success_marker).text(
        path, compression="none", lineSep="\0"
    )
    for name in filesystem.list_names(spark, path):
        if name.endswith(".txt"):
            stem = f"{path}/{name.removesuffix('.txt')}"
            filesystem.rename(spark, f"{stem}.txt", f"{stem}.warc.gz")
    filesystem.create_marker(spark, f"{path}/_SUCCESS")
