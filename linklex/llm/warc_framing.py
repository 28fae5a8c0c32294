"""Detection of WARC record boundaries, independent of how files are split across tasks.

Spark splits a file into *fragments* at every line that looks like the start of a record, which
works from any input split. A record is usually one fragment, but a record that embeds other records
spans several, and a task that starts inside it cannot tell. A first pass therefore collects each
fragment's offset and the end declared by its header. A declared end beyond the fragment is valid if
a later fragment terminates a record exactly there; otherwise the record is corrupt. A second pass
concatenates the fragments accordingly.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
)

from linklex.llm.batches import map_rows
from linklex.scratch import Checkpoint, materialize_with_count

BLANK_LINE = b"\r\n\r\n"

_MAGIC = b"WARC/1."
_VERSION = re.compile(rb"WARC/1\.\d")
_BEFORE_VERSION_LINE = re.compile(rb"(?=WARC/1\.\d\r\n)")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)

_PLACE = {"file": "string", "split": "int64", "at": "int64"}
_LOCATED = pa.schema(_PLACE | {"data": "binary"})
_SURVEYED = pa.schema(
    _PLACE | {"size": "int64", "closes_at": "int64", "reaches": "int64"}
)
_SPAN = pa.schema({"file": "string", "start": "int64", "end": "int64"})
_RECORD = pa.schema(
    {"file": "string", "headers": "string", "block": "binary", "fault": "string"}
)

# The range join between fragments and their enclosing records uses bins of 2 ** 16 bytes.
_STRETCH_BITS = 16

# Broadcast limit for the fragment index of multi-fragment records. Up to this size, fragments are
# concatenated within their own tasks.
MAX_BROADCAST_FRAGMENTS = 200_000

# If at most this many files have records that cross splits, the scan is filtered to those files.
_MAX_LISTED_FILES = 10_000


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file``, ``headers``, ``block`` and ``fault`` for each record or corrupt range."""

    def parse_single_fragments(rows: Iterable[tuple]) -> Iterator[tuple]:
        return _parse_fragment_runs(
            (file, None, data) for file, _, _, data in _locate_fragments(rows)
        )

    simple_records = map_rows(
        _read_fragments(spark, path), parse_single_fragments, _RECORD
    )
    fragments = _read_fragments(_with_fixed_splits(spark), path)
    checkpoint = Checkpoint()
    metadata = checkpoint.save(
        map_rows(fragments, _scan_fragments, _SURVEYED), open=F.count("reaches")
    )
    if not checkpoint.metrics["open"]:
        return simple_records

    fragment_index, count = materialize_with_count(
        _find_multi_fragment_records(metadata)
    )
    if count <= MAX_BROADCAST_FRAGMENTS:
        fragment_index = broadcast(fragment_index)
    else:
        fragment_index = fragment_index.withColumn("is_torn", lit(True))
    annotated = map_rows(fragments, _locate_fragments, _LOCATED).join(
        fragment_index, list(_PLACE), "left"
    )
    within_split = annotated.filter(~col("is_torn").eqNullSafe(True)).select(
        "file", "start", "data"
    )
    reassembled = _reassemble_split_records(fragments, fragment_index.filter("is_torn"))
    # Starting the union with an empty DataFrame binds the result to the caller's session.
    return simple_records.limit(0).union(
        map_rows(within_split.union(reassembled), _parse_fragment_runs, _RECORD)
    )


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session so that every scan uses the same splits, regardless of executor count."""
    session = spark.newSession()
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    settings = spark.conf.getAll | {"spark.sql.files.openCostInBytes": split_size}
    for name, value in settings.items():
        if session.conf.get(name, None) != value:
            session.conf.set(name, value)
    return session


def _read_fragments(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path, lineSep="\n" + _MAGIC.decode())
    with_metadata = lines.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    return with_metadata.withColumn("value", col("value").cast("binary")).toDF(
        "file", "split", "data"
    )


def _locate_fragments(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Restore each fragment's magic prefix and add its offset from the split's first fragment."""
    for (file, split), fragments in itertools.groupby(rows, key=lambda row: row[:2]):
        offset = 0
        for *_, data in fragments:
            data = _MAGIC + data if split or offset else data
            yield file, split, offset, data
            offset += len(data) + 1


def _block_extent(data: bytes) -> tuple[int, int] | None:
    """Return the block's start and end offsets according to the leading header, if there is one."""
    start = data.find(BLANK_LINE) + len(BLANK_LINE)
    if _VERSION.match(data) and (
        length_match := _CONTENT_LENGTH.search(data, 0, start)
    ):
        return start, start + int(length_match[1])
    return None


def _scan_fragments(rows: Iterable[tuple]) -> Iterator[tuple]:
    for file, split, offset, data in _locate_fragments(rows):
        terminated = data if data.endswith(BLANK_LINE) else data + b"\n"
        terminator_offset = (
            offset + len(terminated) - len(BLANK_LINE)
            if terminated.endswith(BLANK_LINE)
            else None
        )
        _, end = _block_extent(terminated) or (0, 0)
        yield file, split, offset, len(data) + 1, terminator_offset, (
            offset + end if end > len(data) else None
        )


def _outermost_spans(spans: Iterable[tuple]) -> Iterator[tuple]:
    """Filter sorted spans as a sequential reader would, skipping any that start in a kept span."""
    last_end = ("", 0)
    for file, start, end in spans:
        if (file, start) >= last_end:
            last_end = file, end
            yield file, start, end


def _find_multi_fragment_records(metadata: DataFrame) -> DataFrame:
    """Return the fragments of multi-fragment records, with each record's ``start`` in its file."""
    base_offset = F.sum("size").over(Window.partitionBy("file").orderBy("split")) - col(
        "size"
    )
    splits = metadata.groupBy("file", "split").agg(F.sum("size").alias("size"))
    with_base = metadata.join(
        splits.select("file", "split", base_offset.alias("base")), ["file", "split"]
    )

    declared_spans = with_base.selectExpr(
        "file", "base + at as start", "base + reaches as end"
    )
    terminators = with_base.selectExpr("file", "base + closes_at as end")
    valid_spans = declared_spans.join(terminators, ["file", "end"]).select(*_SPAN.names)
    sorted_spans = valid_spans.repartition("file").sortWithinPartitions("file", "start")

    bins = sequence(
        shiftright("start", _STRETCH_BITS), shiftright("end", _STRETCH_BITS)
    )
    spans = map_rows(sorted_spans, _outermost_spans, _SPAN).withColumn(
        "stretch", explode(bins)
    )
    offset = col("base") + col("at")
    record_window = Window.partitionBy("file", "start")
    crosses_splits = F.min("split").over(record_window) < F.max("split").over(
        record_window
    )
    return (
        with_base.withColumn("stretch", shiftright(offset, _STRETCH_BITS))
        .join(spans, ["file", "stretch"])
        .filter(offset.between(col("start"), col("end")))
        .select(*_PLACE, "start", crosses_splits.alias("is_torn"))
    )


def _reassemble_split_records(
    fragments: DataFrame, fragment_index: DataFrame
) -> DataFrame:
    """Reassemble the records that no single task can concatenate, shuffling only those records."""
    files = [
        file
        for (file,) in fragment_index.select("file")
        .distinct()
        .take(_MAX_LISTED_FILES + 1)
    ]
    if len(files) <= _MAX_LISTED_FILES:
        fragments = fragments.filter(col("file").isin(files))
    parts = sort_array(collect_list(struct("split", "at", "data")))["data"]
    return (
        map_rows(fragments, _locate_fragments, _LOCATED)
        .join(fragment_index, list(_PLACE))
        .groupBy("file", "start")
        .agg(array_join(parts.cast("array<string>"), "\n").cast("binary").alias("data"))
    )


def _parse_fragment_runs(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Parse fragments into records, merging consecutive ones with the same non-null ``start``."""
    for (file, start), run in itertools.groupby(rows, key=lambda row: row[:2]):
        fragments = (data for *_, data in run)
        for data in fragments if start is None else [b"\n".join(fragments)]:
            yield from ((file, *record) for record in _parse_records(data))


def _parse_records(data: bytes) -> Iterator[tuple]:
    valid_records, corrupt_data = _take_record(data)
    yield from valid_records
    # After corruption, such as an interrupted write, the next record may start mid-line.
    for part in _BEFORE_VERSION_LINE.split(corrupt_data) if corrupt_data else ():
        valid_records, rest = _take_record(part)
        yield from valid_records
        if _block_extent(rest):
            header, _, block = rest.partition(BLANK_LINE)
            yield header.decode(errors="replace"), block, "bad_length"
        elif rest.strip():
            yield None, rest, "bad_header"


def _take_record(data: bytes) -> tuple[list[tuple], bytes]:
    """Return the leading record, if it matches its declared length, and the remaining bytes."""
    if extent := _block_extent(data):
        start, end = extent
        rest = data[end:].lstrip(b"\r\n")
        if end <= len(data) and (not rest or data.startswith(BLANK_LINE, end)):
            header = data[: start - len(BLANK_LINE)].decode(errors="replace")
            return [(header, data[start:end], None)], rest
    return [], data
