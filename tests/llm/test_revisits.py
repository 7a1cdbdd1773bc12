"""Test WARC format compatibility and lossless write/read round trips."""

import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import lit

from tests.llm.corpora import prose, run_sql
from tests.support import create_arrow_table, assert_rows, create_df
from tillwatch import schemas
from tillwatch.llm.queries import ARCHIVED_PAGES_SQL
from tillwatch.llm.revisits import archive_pages, read_captures, resolve_revisits
from tillwatch.llm.warc import read_archives

PAGE_SCHEMA = schemas.schema(
    page_id=schemas.LONG, url=schemas.STRING, html=schemas.STRING
)

# Synthetic payload that mimics a WARC record terminator followed by a new record header.
WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\0" * 3
)


def create_pages_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        ("payload", "digest", "record_id", "original"), lit("clash")
    )
    return (
        create_df(spark, rows, PAGE_SCHEMA)
        .repartition(3)
        .withColumns(conflicting_columns)
    )


def members(directory):
    """Yield each archive's gzip members, decompressed independently as in a random-access read."""
    for archive in directory.glob("*.warc.gz"):
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_payloads_round_trip_and_duplicates_refer_to_smallest_id(spark, tmp_path):
    payloads = (
        [prose("hot")] * 40
        + [prose(seed) for seed in range(30)]
        + [prose(0, 99) * 20_000]
    )
    payloads += [
        None,
        "",
        "x" * 99,
        "x" * 100,
        "é" * 49,
        "é" * 50,
        WARC_LIKE_PAYLOAD,
    ] * 2
    rows = [
        (-n, f"http://example.com/{n % 9}", html) for n, html in enumerate(payloads)
    ]
    archive_pages(create_pages_df(spark, rows), f"{tmp_path}/crawl")
    resolved_df = resolve_revisits(read_captures(spark, f"{tmp_path}/crawl"))
    expected = run_sql(ARCHIVED_PAGES_SQL, pages=create_arrow_table(rows, PAGE_SCHEMA))
    assert_rows(resolved_df.select(expected.column_names), expected)
    expected_pages = [
        (page_id, url, (html or "").encode()) for page_id, url, html in rows
    ]
    assert_rows(resolved_df.select("page_id", "url", "payload"), expected_pages)


def test_each_record_is_gzip_member_with_standard_warc_headers(spark, tmp_path):
    html = prose(1)
    rows = [
        (2, "http://example.com/b\r\nX: y", html),
        (1, "http://example.com/a", html),
    ]
    archive_pages(
        create_pages_df(spark, rows),
        f"{tmp_path}/crawl",
        datetime(2026, 9, 21, tzinfo=UTC),
    )
    records = {}
    for member in members(tmp_path / "crawl"):
        header_bytes, block = re.fullmatch(
            rb"WARC/1.1\r\n(.*?)\r\n\r\n(.*)\r\n\r\n", member, re.S
        ).groups()
        headers = dict(
            line.split(": ", 1) for line in header_bytes.decode().split("\r\n")
        )
        assert int(headers["Content-Length"]) == len(block)
        records[headers["WARC-Type"]] = headers | {
            "payload": block.split(b"\r\n\r\n")[1]
        }
    response = records["response"]
    revisit = records["revisit"]
    assert (response["payload"].decode(), revisit["payload"]) == (html, b"")
    digest = f"sha256:{hashlib.sha256(html.encode()).hexdigest()}"
    assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"] == digest
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", response["WARC-Record-ID"])
    assert (
        revisit["WARC-Refers-To-Date"]
        == response["WARC-Date"]
        == "2026-09-21T00:00:00Z"
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://example.com/a"
    assert revisit["WARC-Target-URI"] == "http://example.com/b%0D%0AX: y"
    assert revisit["WARC-Profile"].endswith("/revisit/identical-payload-digest")


def test_null_ids_sort_last_and_duplicate_rows_are_preserved(spark, tmp_path):
    rows = [
        (page_id, url, prose(2))
        for page_id, url in ((None, None), (5, "b"), *[(5, "a")] * 2)
    ]
    archive_pages(create_pages_df(spark, rows), f"{tmp_path}/crawl")
    captures_df = read_captures(spark, f"{tmp_path}/crawl").drop("payload")
    response = (5, "a", "response", None)
    assert_rows(
        resolve_revisits(captures_df).select(
            "page_id", "url", "record_type", "refers_to"
        ),
        [
            (None, "about:blank", "revisit", 5),
            (5, "b", "revisit", 5),
            response,
            response,
        ],
    )
    unmatched_df = resolve_revisits(captures_df.where("record_type = 'revisit'"))
    assert_rows(unmatched_df.select("refers_to", "payload_bytes"), [(None, None)] * 2)


def test_empty_input_writes_no_records_and_existing_output_is_rejected(spark, tmp_path):
    archive_pages(create_pages_df(spark, []), f"{tmp_path}/crawl")
    assert resolve_revisits(read_captures(spark, f"{tmp_path}/crawl")).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        archive_pages(create_pages_df(spark, []), f"{tmp_path}/crawl")


def test_reads_third_party_archives_and_rejects_truncated_files(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nCONTENT-LENGTH:  5\r\n\r\nhello\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(record)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(2 * record))
    records_df = read_archives(spark, str(tmp_path)).selectExpr(
        "headers['warc-type']", "block"
    )
    assert_rows(records_df, [("warcinfo", b"hello")] * 3)
    (tmp_path / "cut.warc").write_bytes(record[:-6])
    with pytest.raises(PythonException, match="cut.warc ends inside a record"):
        read_archives(spark, str(tmp_path)).collect()


def test_revisit_without_refers_to_header_is_resolved_by_digest(spark, tmp_path):
    def make_record(page_id, record_type, extra_headers, payload=""):
        block = f"HTTP/1.1 200 OK\r\n\r\n{payload}"
        base_headers = [
            f"WARC-Type: {record_type}",
            f"WARC-Page-ID: {page_id}",
            f"WARC-Record-ID: <id:{page_id}>",
        ]
        header_lines = [
            "WARC/1.0",
            *base_headers,
            *extra_headers,
            f"Content-Length: {len(block)}",
        ]
        return "\r\n".join([*header_lines, "", block, "", ""])

    # These are placeholder digests, not real payload hashes.
    shared_digest = "WARC-Payload-Digest: sha1:AAAA"
    unmatched_digest = "WARC-Payload-Digest: sha1:BBBB"
    records = [
        make_record("", "response", [shared_digest], "hello"),
        make_record(2, "response", [shared_digest], "hello"),
        make_record(1, "response", [shared_digest], "hello"),
        make_record(3, "response", [], "no digest"),
        make_record(4, "revisit", [shared_digest]),
        make_record(5, "revisit", [shared_digest.replace(" ", "\r\n\t ")]),
        make_record(6, "revisit", [shared_digest, "WARC-Refers-To: <id:2>"]),
        make_record(7, "revisit", [unmatched_digest]),
        make_record(8, "revisit", []),
    ]
    (tmp_path / "crawl.warc").write_bytes("".join(records).encode())
    resolved_df = resolve_revisits(read_captures(spark, str(tmp_path)))
    assert_rows(
        resolved_df.where("record_type = 'revisit'").select(
            "page_id", "refers_to", "payload"
        ),
        [
            (4, 1, b"hello"),
            (5, 1, b"hello"),
            (6, 2, b"hello"),
            (7, None, None),
            (8, None, None),
        ],
    )
