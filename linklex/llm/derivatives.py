"""Derive metadata (WAT) and plain-text (WET) records from WARC response records.

Each derived record references its source response in ``WARC-Refers-To``, so extracted text can
always be traced back to the bytes that were fetched.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, trim, when

from linklex.llm.batches import map_rows, text_or_empty
from linklex.llm.warc import VERSION, get_header, parse_fields
from linklex.llm.web_pages import (
    MAX_INFLATED_BYTES,
    ExtractedPage,
    parse_response,
    parse_page,
)

_SCHEMA = pa.schema(
    {
        "record_type": "string",
        "record_id": "string",
        "refers_to": "string",
        "target_uri": "string",
        "block_digest": "string",
        "source_payload_digest": "string",
        "source_intact": "bool",
        "source_headers": "string",
        "fault": "string",
        "headers": "string",
        "block": "binary",
    }
)

# Fallback WARC-Date for derived records whose source response has no date.
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def _sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _verify_digest(digest: str | None, data: bytes) -> bool | None:
    """Check a Base32 or hex ``algorithm:value`` digest. Return ``None`` if missing or unsupported."""
    algorithm, _, expected = (digest or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    if expected == actual.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def _make_record_id(*parts: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts)).urn}>"


def _derive_from_response(
    source_headers: str,
    source_block: bytes,
    read_fault: str | None,
    max_inflated_bytes: int,
) -> Iterator[tuple]:
    _, fields = parse_fields(source_headers)
    header_map = {name.lower(): value for name, value in reversed(fields) if value}
    block_digest = header_map.get("warc-block-digest") or _sha1_digest(source_block)
    source_id = header_map.get("warc-record-id") or _make_record_id(
        source_headers, block_digest
    )
    uri = header_map.get("warc-target-uri")
    date = header_map.get("warc-date")
    is_intact = _verify_digest(header_map.get("warc-block-digest"), source_block)

    response = None if read_fault else parse_response(source_block)
    payload_digest = header_map.get("warc-payload-digest") or (
        response and _sha1_digest(response.payload)
    )
    fallback_page = ExtractedPage.unread(read_fault or "not_http")
    page = parse_page(response, max_inflated_bytes) if response else fallback_page
    fault_flags = {
        "truncated": "warc-truncated" in header_map,
        "bad_digest": is_intact is False,
    }
    fault = page.fault or next(filter(fault_flags.get, fault_flags), None)
    metadata = {
        "warc": {"headers": fields, "block_digest": block_digest, "intact": is_intact},
        "http": response and {"status": response.status, "headers": response.fields},
        "payload": response
        and {"length": len(response.payload), "digest": payload_digest},
        "page": (
            None if page.text is None else {"title": page.title, "links": page.links}
        ),
        "fault": fault,
    }

    blocks = {"metadata": ("application/json", json.dumps(metadata).encode())}
    if page.text is not None:
        blocks["conversion"] = ("text/plain; charset=utf-8", page.text.encode())
    record_ids = {
        record_type: _make_record_id(record_type, source_id) for record_type in blocks
    }
    for record_type, (content_type, block) in blocks.items():
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_ids[record_type],
            "WARC-Date": date or _UNKNOWN_DATE,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": (
                record_ids.get("conversion") if record_type == "metadata" else None
            ),
            "WARC-Block-Digest": (digest := _sha1_digest(block)),
            "Source-Block-Digest": block_digest,
            "Source-Payload-Digest": payload_digest,
            "Source-Fault": fault,
            "Content-Type": content_type,
            "Content-Length": str(len(block)),
        }
        header_lines = [
            VERSION,
            *(f"{name}: {value}" for name, value in headers.items() if value),
        ]
        record_info = (
            record_type,
            record_ids[record_type],
            source_id,
            uri,
            digest,
            payload_digest,
            is_intact,
            source_headers,
        )
        yield *record_info, fault, "\r\n".join(header_lines), block


def derive_records(
    records_df: DataFrame, max_inflated_bytes: int = MAX_INFLATED_BYTES
) -> DataFrame:
    """Derive a ``metadata`` record per response, plus a ``conversion`` record per readable page.

    The metadata block is JSON containing all WARC and HTTP headers in their original order, the
    digests, and the page title and links. Its ``WARC-Concurrent-To`` header references the
    conversion record, which contains the visible text. In addition to ``headers`` and ``block``,
    which can be passed to ``write_warc``, each row has ``record_type``, ``record_id``,
    ``refers_to``, ``target_uri`` and ``block_digest``. The source response is described by
    ``source_headers``, ``source_payload_digest`` and ``source_intact``, which indicates whether the
    source block matches its digest.

    If the text is missing or unreliable, ``fault`` gives the reason, as does the metadata block:

    - No conversion record is produced for ``not_http``, ``no_success``, ``not_text``,
      ``unknown_encoding``, ``too_large`` (over ``max_inflated_bytes``) or a ``read_warc`` fault.
    - The readable content is converted and flagged for ``truncated``, ``bad_chunks``,
      ``corrupt_encoding`` and ``bad_digest``.

    Non-response records and rows without headers are skipped unless they have a fault. A null block
    is treated as empty, an empty page yields an empty conversion, and long pages are not truncated.
    Missing IDs and digests are computed. New IDs are derived deterministically from the response
    ID, so duplicate rows and task retries produce identical records. Empty input returns an empty
    result. No shuffle is required.
    """

    def derive_rows(rows: Iterable[tuple]) -> Iterator[tuple]:
        return (
            record
            for row in rows
            for record in _derive_from_response(*row, max_inflated_bytes)
        )

    input_fault = (col("fault") if "fault" in records_df.columns else lit(None)).cast(
        "string"
    )
    read_fault = when(input_fault.isin("bad_length", "bad_header"), input_fault)
    is_response = lower(trim(get_header("WARC-Type"))) == "response"
    sources_df = records_df.filter(is_response | read_fault.isNotNull()).select(
        text_or_empty("headers").alias("headers"),
        coalesce("block", lit(b"")).alias("block"),
        read_fault.alias("damage"),
    )
    return map_rows(sources_df, derive_rows, _SCHEMA)
