"""Extraction of a page's title, links and visible text from a raw HTTP response.

Every regex here runs in linear time, even on unclosed tags and comments.
"""

from __future__ import annotations

import codecs
import html
import re
import zlib
from typing import NamedTuple

from linklex.llm.warc import parse_fields

# Default limit on the decompressed body size. Larger bodies are reported as ``too_large``.
MAX_INFLATED_BYTES = 1 << 28

# Bytes to decompress at a time. Working incrementally preserves the text before any corruption.
_INFLATE_STEP = 1 << 14

# The HTML elements that begin a new line.
_BLOCK_TAG_NAMES = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header"
    "|hr|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul"
)
_INSIDE_TAG = r"""(?:[^<>"']++|"[^<"]*+"|'[^<']*+'|["'])*+"""

_HIDDEN_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)(?![^\s/>]).*?(?:</\1\s*>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_BLOCK_TAG = re.compile(
    rf"</?(?:{_BLOCK_TAG_NAMES})(?![^\s/>]){_INSIDE_TAG}>", re.IGNORECASE
)
_TAG = re.compile(rf"<[a-zA-Z/!?]{_INSIDE_TAG}>")
_TITLE = re.compile(rf"<title(?![^\s>]){_INSIDE_TAG}>([^<]*)", re.IGNORECASE)
_LINK = re.compile(
    r"""<a(?=\s)[^<>]*?\shref\s*+=\s*+(?:"([^<"]*+)"|'([^<']*+)'|([^\s<>]++))""",
    re.IGNORECASE,
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHUNK_HEADER = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")
_TRAILER = re.compile(rb"(?:[\w-]++:[^\r\n]*+\r?\n)*+[\r\n]*+")
_PARTIAL_CHUNK_HEADER = re.compile(rb"[0-9a-fA-F]{0,15}\r?")


class HttpResponse(NamedTuple):
    """An HTTP response. ``payload`` is the body as sent, with chunked transfer encoding removed.

    ``fault`` is ``truncated`` if the body ends early, and ``bad_chunks`` if chunks are malformed.
    """

    status: int
    fields: list[tuple[str, str]]
    payload: bytes
    fault: str | None = None

    def field(self, name: str) -> str:
        """Return the lowercased value of the first header matching lowercase ``name``, or ``""``."""
        return next(
            (value.lower() for key, value in self.fields if key.lower() == name), ""
        )


class ExtractedPage(NamedTuple):
    """A page's title, link targets and visible text, with one line per block element.

    If ``text`` is missing or possibly incomplete, ``fault`` gives the reason.
    """

    title: str | None
    links: list[str]
    text: str | None
    fault: str | None = None

    @classmethod
    def unread(cls, fault: str) -> ExtractedPage:
        """Return a page with no content and the given fault."""
        return cls(None, [], None, fault)


def parse_response(block: bytes) -> HttpResponse | None:
    """Parse a record's block as an HTTP response, or return ``None`` if it is not one."""
    header, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    if not (status := re.match(rb"HTTP/[\d.]+ +(\d{3})", header)):
        return None
    response = HttpResponse(
        int(status[1]), parse_fields(header.decode("latin-1"))[1], b"".join(body)
    )
    if "chunked" in response.field("transfer-encoding"):
        return HttpResponse(
            response.status, response.fields, *_decode_chunked_body(response.payload)
        )
    length_match = re.fullmatch("[0-9]{1,18}", response.field("content-length"))
    is_truncated = length_match and int(length_match[0]) > len(response.payload)
    return response._replace(fault="truncated" if is_truncated else None)


def _decode_chunked_body(body: bytes) -> tuple[bytes, str | None]:
    """Decode chunked transfer encoding and return the payload and any fault.

    Crawlers often dechunk the body but keep the header, so the framing must be valid to the end.
    """
    chunks, offset = [], 0
    while header := _CHUNK_HEADER.match(body, offset):
        end = header.end() + int(header[1], 16)
        if end == header.end() and _TRAILER.fullmatch(body, end):
            return b"".join(chunks), None
        # A truncated first chunk is indistinguishable from text whose first line is a number.
        if chunks and body[end : end + 2] in (b"", b"\r"):
            return b"".join([*chunks, body[header.end() : end]]), "truncated"
        if not (terminator := _CHUNK_END.match(body, end)):
            return body, "bad_chunks"
        chunks.append(body[header.end() : end])
        offset = terminator.end()
    if chunks and _PARTIAL_CHUNK_HEADER.fullmatch(body, offset):
        return b"".join(chunks), "truncated"
    return body, "bad_chunks" if chunks else None


def _inflate(
    data: bytes, window_bits: int, max_bytes: int
) -> tuple[bytes | None, str | None]:
    """Decompress as much of a multi-member stream as possible; return the output and any fault."""
    body, decompressor = bytearray(), None
    for start in range(0, len(data), _INFLATE_STEP):
        pending = data[start : start + _INFLATE_STEP]
        while pending and (decompressor or pending.strip(b"\0\r\n")):
            decompressor = decompressor or zlib.decompressobj(window_bits)
            try:
                body += decompressor.decompress(pending, max_bytes + 1 - len(body))
            except zlib.error:
                return bytes(body) or None, "corrupt_encoding"
            if len(body) > max_bytes:
                return None, "too_large"
            pending = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
    return (bytes(body) or None, "truncated") if decompressor else (bytes(body), None)


def _decompress_payload(
    response: HttpResponse, max_bytes: int
) -> tuple[bytes | None, str | None]:
    encoding = response.field("content-encoding")
    if encoding in ("", "identity"):
        return response.payload, None
    if encoding not in ("gzip", "x-gzip", "deflate"):
        return None, "unknown_encoding"
    # Try a gzip or zlib wrapper first, then fall back to the raw deflate that some servers send.
    wrapped_result = _inflate(response.payload, 32 + zlib.MAX_WBITS, max_bytes)
    if wrapped_result == (None, "corrupt_encoding"):
        raw_result = _inflate(response.payload, -zlib.MAX_WBITS, max_bytes)
        return raw_result if raw_result[1] in (None, "too_large") else wrapped_result
    return wrapped_result


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode using the BOM, the header charset, the page's own charset or UTF-8, in that order."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    if not body.startswith(codecs.BOM_UTF8):
        for charset_match in _CHARSET.finditer(
            f"{content_type} {body[:1024].decode('latin-1')}"
        ):
            try:
                return body.decode(charset_match[1], "replace").encode().decode()
            except (LookupError, UnicodeError):
                continue
    return body.decode("utf-8-sig", "replace")


def parse_page(
    response: HttpResponse, max_inflated_bytes: int = MAX_INFLATED_BYTES
) -> ExtractedPage:
    """Extract the page from a successful HTML or plain-text response, or report the fault."""
    content_type = response.field("content-type") or "text/html"
    is_html = "html" in content_type.partition(";")[0]
    if not 200 <= response.status < 300:
        return ExtractedPage.unread("no_success")
    if not (is_html or content_type.startswith("text/plain")):
        return ExtractedPage.unread("not_text")
    body, fault = _decompress_payload(response, max_inflated_bytes)
    if body is None:
        return ExtractedPage.unread(fault)
    fault = fault or response.fault or ("truncated" if response.status == 206 else None)
    source = _decode_body(body, content_type)
    if not is_html:
        return ExtractedPage(None, [], source, fault)

    markup = _HIDDEN_CONTENT.sub("", source).replace("\n", " ")
    title = _TITLE.search(markup)
    blocks = html.unescape(_TAG.sub("", _BLOCK_TAG.sub("\n", markup))).split("\n")
    return ExtractedPage(
        title and " ".join(html.unescape(title[1]).split()),
        [html.unescape("".join(target)).strip() for target in _LINK.findall(markup)],
        "\n".join(line for block in blocks if (line := " ".join(block.split()))),
        fault,
    )
