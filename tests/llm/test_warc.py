"""Tests for WARC I/O and derived records. All pages, URLs and corrupt data are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import random
import re
import time
import zlib
from collections import Counter
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, octet_length, when

from linklex.llm import warc_framing
from linklex.llm.derivatives import derive_records
from linklex.llm.warc import get_header, parse_fields, read_warc, write_warc
from linklex.llm.web_pages import ExtractedPage, parse_response, parse_page
from tests.support import collect_rows, get_sample_data_dir

PAGE_HTML = (
    '<html><head><title>Fish &amp; chips</title><script>var end = "</p>";</script></head><body>'
    '<!-- <a href="/hidden"> --><p title="1 > 0">One\n  <b>two</b><br>3 < 4</p>'
    "<a class=x HREF='/a?b=1&amp;c=2'>Größe</a> <a href=next>on</a>"
)
EXPECTED_TEXT = "Fish & chips\nOne two\n3 < 4\nGröße on"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def http(body: bytes, *headers: str, status: int = 200) -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status} Any", *headers, "", ""]).encode() + body


def make_record(
    name: str, block: bytes, record_type: str = "response"
) -> tuple[str, bytes]:
    fields = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <urn:{name}>",
        "X-Note: a",
        "X-Note: b",
    ]
    fields += [
        f"WARC-Target-URI: http://example.org/{name}",
        "WARC-Date: 2025-03-03T00:00:00Z",
    ]
    fields += [f"WARC-Block-Digest: {digest(block)}", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.0", *fields]), block


def make_archive(*records: tuple[str, bytes]) -> bytes:
    return b"".join(
        b"%s\r\n\r\n%s\r\n\r\n" % (headers.encode(), block)
        for headers, block in records
    )


def table(spark, records: list[tuple]):
    df = spark.createDataFrame(records, "headers string, block binary")
    return df.withColumns({"record_id": lit("mine"), "refers_to": lit("mine")})


@pytest.mark.parametrize(
    "block",
    [
        http(PAGE_HTML.encode()),
        http(
            PAGE_HTML.encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"
        ),
        http(
            b"<meta charset='cp1252'>" + PAGE_HTML.encode("cp1252"),
            "content-type: TEXT/HTML",
        ),
        http(PAGE_HTML.encode(), "Content-Type: text/html; charset=hex"),
        http(PAGE_HTML.encode("utf-16")),
        http(gzip.compress(PAGE_HTML.encode()), "Content-Encoding: gzip"),
        http(
            b"5\r\n%s\r\n%x;x\r\n%s\r\n0\r\n\r\n"
            % (
                PAGE_HTML[:5].encode(),
                len(PAGE_HTML[5:].encode()),
                PAGE_HTML[5:].encode(),
            ),
            "Transfer-Encoding: chunked",
        ),
    ],
)
def test_parses_page_across_charsets_and_http_encodings(block):
    assert parse_page(parse_response(block)) == ExtractedPage(
        "Fish & chips", ["/a?b=1&c=2", "next"], EXPECTED_TEXT
    )


@pytest.mark.parametrize("unit", ["<", "<a ", "<!--", "<script>", "<p '", " "])
def test_unclosed_markup_parses_in_linear_time(unit):
    start_time = time.process_time()
    parse_page(parse_response(http(("<a " + unit * 200_000).encode())))
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("compress", [False, True])
def test_records_round_trip_byte_for_byte(spark, tmp_path, compress):
    nested = make_archive(make_record("inner", b"x"), make_record("second", b"\n"))
    blocks = [b"", bytes(range(256)), b"\n" + nested, b"\r\n\r\n", b"z" * 3_000_000]
    records = [make_record(str(i), block) for i, block in enumerate(blocks)]
    write_warc(
        table(spark, [*records, (None, b"")]).coalesce(1),
        str(tmp_path / "out"),
        compress,
    )

    (written,) = [file.read_bytes() for file in tmp_path.glob("out/part-*")]
    assert (gzip.decompress(written) if compress else written) == make_archive(*records)
    reloaded_df = read_warc(spark, str(tmp_path / "out")).drop("file")
    assert collect_rows(reloaded_df) == [(*record, None) for record in records]


def test_each_compressed_record_is_a_separate_gzip_member(spark, tmp_path):
    records = [
        make_record("a", b"one"),
        make_record("huge", b"z" * (1 << 24)),
        make_record("b", b""),
    ]
    write_warc(table(spark, records).coalesce(1), str(tmp_path / "out"), compress=True)

    (remaining,), members = [
        file.read_bytes() for file in tmp_path.glob("out/*.warc.gz")
    ], []
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == [make_archive(record) for record in records]
    assert (tmp_path / "out" / "_SUCCESS").exists()
    reloaded_df = read_warc(spark, str(tmp_path / "out")).select(
        octet_length("block"), "fault"
    )
    assert collect_rows(reloaded_df) == [(len(block), None) for _, block in records]


@pytest.mark.parametrize("compress", [False, True])
def test_empty_archive_round_trips(spark, tmp_path, compress):
    write_warc(table(spark, []), str(tmp_path / "out"), compress)
    assert collect_rows(read_warc(spark, str(tmp_path / "out"))) == []


def test_reads_split_files_gzip_members_and_corrupt_records(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    records = [make_record(str(i), b"body %d" % i) for i in range(60)]
    (tmp_path / "plain.warc").write_bytes(make_archive(*records[:40]))
    members = b"".join(gzip.compress(make_archive(record)) for record in records[40:59])
    (tmp_path / "members.warc.gz").write_bytes(members)
    corrupt_data = (
        b"noise\n" + make_archive(records[59], make_record("cut", b"0123456789"))[:-9]
    )
    (tmp_path / "damaged.warc").write_bytes(corrupt_data)

    actual = Counter(
        collect_rows(read_warc(spark, str(tmp_path)).select("block", "fault"))
    )
    expected_faults = [(b"noise", "bad_header"), (b"01234", "bad_length")]
    assert actual == Counter([(block, None) for _, block in records] + expected_faults)


def with_content_length(record: tuple[str, bytes], length: int) -> tuple[str, bytes]:
    return (
        re.sub(r"Content-Length: \d+", f"Content-Length: {length}", record[0]),
        record[1],
    )


def read_records_sequentially(data: bytes) -> list[tuple]:
    """Return (headers, block) per record in order. The block is None if Content-Length is wrong."""
    records = []
    while data:
        headers, _, rest = data.partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", headers)[1])
        if re.match(rb"\r\n\r\n(WARC/1\.|\Z)", rest[length:]):
            block, data = rest[:length], rest[length + 4 :]
        else:
            block = None
            data = b"".join(rest.partition(b"\nWARC/1.")[1:])[1:]
        records.append((headers.decode(), block))
    return records


@pytest.mark.parametrize(
    ("split_bytes", "broadcast"), [(701, 999), (2000, 0), (10**6, 999)]
)
def test_matches_sequential_reader_for_any_split_size(
    spark, configure, monkeypatch, tmp_path, split_bytes, broadcast
):
    configure("spark.sql.files.maxPartitionBytes", str(split_bytes))
    monkeypatch.setattr(warc_framing, "MAX_BROADCAST_FRAGMENTS", broadcast)
    plain = [make_record(str(i), b"\xff body %d" % i) for i in range(20)]
    quoting = make_record(
        "quoting", http(b"<pre>\n" + make_archive(*plain) + b"</pre>")
    )
    nested = make_record(
        "nested", make_archive(plain[0], make_record("deep", make_archive(*plain[:3])))
    )
    corrupt = [with_content_length(plain[1], length) for length in (2, 1000, 10**15)]
    data = make_archive(
        plain[0], quoting, *plain[:4], *corrupt, nested, corrupt[1], plain[5], nested
    )
    (tmp_path / "a.warc").write_bytes(data)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(data))

    records_df = read_warc(spark, str(tmp_path))
    configure("spark.sql.files.maxPartitionBytes", "1500")
    actual = collect_rows(
        records_df.select("headers", when(col("fault").isNull(), col("block")))
    )
    assert (
        Counter(actual) == Counter(read_records_sequentially(data) * 2)
        and len(actual) == 26
    )
    assert records_df.sparkSession is spark


@pytest.mark.parametrize("damage", ["too long", "broken off", "no version"])
def test_corrupt_record_drops_only_its_own_conversion(spark, tmp_path, damage):
    records = [make_record(str(i), http(b"page %d" % i)) for i in range(100)]
    corrupt_data, fault = {
        "too long": (
            make_archive(with_content_length(records[3], 10**6)),
            "bad_length",
        ),
        "broken off": (make_archive(records[3])[:-9], "bad_length"),
        "no version": (b"#" + make_archive(records[3])[1:], "bad_header"),
    }[damage]
    (tmp_path / "a.warc").write_bytes(
        make_archive(*records[:3]) + corrupt_data + make_archive(*records[4:])
    )
    derived_rows = derive_records(read_warc(spark, str(tmp_path))).collect()

    texts = {
        row.refers_to: row.block
        for row in derived_rows
        if row.record_type == "conversion"
    }
    assert texts == {f"<urn:{i}>": b"page %d" % i for i in range(100) if i != 3}
    (fault_row,) = [row for row in derived_rows if row.fault]
    assert fault_row.fault == json.loads(fault_row.block)["fault"] == fault


def test_reports_fault_for_missing_or_partial_text(spark):
    long_body = random.Random(1).randbytes(60_000).hex().encode()
    plain_header = "Content-Type: text/plain"
    gzip_header = "Content-Encoding: gzip"
    chunked_header = "Transfer-Encoding: chunked"
    report = b"2024 annual report\n" + long_body
    raw_deflate = zlib.compress(b"bare", wbits=-15)
    cases = [
        (
            gzip.compress(b"one ") + gzip.compress(long_body),
            gzip_header,
            b"one " + long_body,
            None,
        ),
        (raw_deflate, "Content-Encoding: deflate", b"bare", None),
        (gzip.compress(long_body)[:-3], gzip_header, long_body, "truncated"),
        (gzip.compress(b"one") + b"junk", gzip_header, b"one", "corrupt_encoding"),
        (b"never packed", gzip_header, None, "corrupt_encoding"),
        (gzip.compress(long_body * 2), gzip_header, None, "too_large"),
        (b"any", "Content-Encoding: br", None, "unknown_encoding"),
        (report, chunked_header, report, None),
        (b"12\n" + long_body, chunked_header, b"12\n" + long_body, "bad_chunks"),
        (b"2024\nshort", chunked_header, b"2024\nshort", "bad_chunks"),
        (b"3\r\none\r\n9\r\n tw", chunked_header, b"one tw", "truncated"),
        (b"3\r\none\r\n0\r\nX-Sum: 1\r\n\r\n", chunked_header, b"one", None),
        (b"half", "Content-Length: 8", b"half", "truncated"),
    ]
    response_cases = [
        (http(body, plain_header, header), *expected)
        for body, header, *expected in cases
    ]
    response_cases += [
        (http(b"gone", status=404), None, "no_success"),
        (b"ftp", None, "not_http"),
    ]
    response_cases += [(http(b"\x89PNG", "Content-Type: image/png"), None, "not_text")]
    records = [
        make_record(str(i), block) for i, (block, *_) in enumerate(response_cases)
    ]
    derived_rows = derive_records(
        table(spark, records), max_inflated_bytes=200_000
    ).collect()

    rows_by_key = {(row.refers_to, row.record_type): row for row in derived_rows}
    for i, (_, text, fault) in enumerate(response_cases):
        conversion = rows_by_key.get((f"<urn:{i}>", "conversion"))
        assert (conversion and conversion.block) == text, i
        assert rows_by_key[f"<urn:{i}>", "metadata"].fault == fault, i
        if conversion:
            assert (
                dict(parse_fields(conversion.headers)[1]).get("Source-Fault") == fault
            )


class ReferenceHtmlParser(HTMLParser):
    """Extract a page's text and links with the standard library's HTML parser."""

    def __init__(self, page: str) -> None:
        super().__init__()
        self.text, self.links = "", []
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.links += [
            value.strip() for name, value in attrs if (tag, name) == ("a", "href")
        ]

    def handle_data(self, data):
        self.text += "" if self.cdata_elem in ("script", "style") else data


def test_sample_page_text_and_links_match_reference_parser():
    for html in pq.read_table(f"{get_sample_data_dir('sf0.01')}/pages.parquet")[
        "html"
    ].to_pylist():
        page = parse_page(parse_response(http(html.encode())))
        expected = ReferenceHtmlParser(html)
        assert "".join(page.text.split()) == "".join(expected.text.split())
        assert page.links == expected.links


def test_derived_records_are_linked_and_preserve_provenance(spark, tmp_path):
    headers, block = make_record(
        "page", http(PAGE_HTML.encode(), "Set-Cookie: a", "Set-Cookie: b")
    )
    derived_df = derive_records(table(spark, [(headers, block)]))
    metadata, conversion = derived_df.collect()
    for record in (metadata, conversion):
        fields = dict(parse_fields(record.headers)[1])
        assert fields["WARC-Refers-To"] == record.refers_to == "<urn:page>"
        assert (
            fields["WARC-Target-URI"] == record.target_uri == "http://example.org/page"
        )
        assert (
            fields["WARC-Block-Digest"] == record.block_digest == digest(record.block)
        )
        assert (
            fields["Source-Payload-Digest"]
            == record.source_payload_digest
            == digest(PAGE_HTML.encode())
        )
        assert (record.source_headers, record.source_intact) == (headers, True)
    assert conversion.block.decode() == EXPECTED_TEXT

    metadata_json = json.loads(metadata.block)
    assert metadata_json["warc"]["headers"] == [
        list(field) for field in parse_fields(headers)[1]
    ]
    assert metadata_json["http"]["headers"] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b"],
    ]
    assert metadata_json["page"] == {
        "title": "Fish & chips",
        "links": ["/a?b=1&c=2", "next"],
    }

    write_warc(derived_df, str(tmp_path / "derived"))
    reloaded_df = read_warc(spark, str(tmp_path / "derived"))
    links = collect_rows(
        reloaded_df.select(get_header("warc-concurrent-to"), "block", "fault")
    )
    assert links == [
        (conversion.record_id, metadata.block, None),
        (None, conversion.block, None),
    ]


def test_handles_edge_case_records(spark):
    records = [
        make_record("request", b"GET /", "request"),
        make_record("missing", http(b"gone", status=404)),
        make_record("image", http(b"\x89PNG", "Content-Type: image/png")),
        make_record("packed", http(b"broken", "Content-Encoding: br")),
        make_record("empty", http(b"")),
        make_record("empty", http(b"")),
        (make_record("changed", http(b"old"))[0], http(b"new")),
        (make_record("null", b"")[0], None),
        (None, b"no header"),
    ]
    derived_df = derive_records(table(spark, records))
    record_counts = Counter(
        collect_rows(derived_df.select("refers_to", "record_type", "source_intact"))
    )
    names_without_text = ("missing", "image", "packed", "null")
    assert record_counts == Counter(
        [(f"<urn:{name}>", "metadata", True) for name in names_without_text]
        + [
            ("<urn:empty>", record_type, True)
            for record_type in ("metadata", "conversion")
        ]
        * 2
        + [
            ("<urn:changed>", record_type, False)
            for record_type in ("metadata", "conversion")
        ]
    )
    assert derived_df.select("record_id").distinct().count() == len(record_counts)

    missing_id_df = derive_records(
        table(spark, [("WARC/1.1\r\nWARC-Type: response", http(b"hi"))])
    )
    assert [row.refers_to[:10] for row in missing_id_df.collect()] == ["<urn:uuid:"] * 2
    assert derive_records(table(spark, [])).collect() == []
