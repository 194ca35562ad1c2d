"""Tests for WACZ package round trips and byte-range reads of third-party packages."""

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from tests.llm.support import create_df
from tests.support import assert_same_rows, rows_of
from trendlens.llm.tables import read_table
from trendlens.llm.warc import zip_directory
from trendlens.llm.warc.reading import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from trendlens.llm.warc.records import parse_record, render_record
from trendlens.llm.warc.writing import (
    UNKNOWN_URL,
    run_archive_round_trip,
    write_packages,
)
from trendlens.llm.warc.zip_directory import BadPackage

PAGES_SCHEMA = "page_id long, url string, html string"


def build_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        zip_file.comment = comment
        for name, (content, method) in members.items():
            zip_file.writestr(name, content, method)
    return buffer.getvalue()


@pytest.mark.parametrize("zip64", [False, True])
def test_read_directory_finds_all_members(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    members = {
        "empty": (b"", zipfile.ZIP_STORED),
        "größer": (bytes(range(256)) * 700, zipfile.ZIP_STORED),
        "small": (b"x", zipfile.ZIP_STORED),
        "packed": (b"line\n" * 90_000, zipfile.ZIP_DEFLATED),
    }
    data = build_zip(members, comment=b"PK\x05\x06" + b" looks like the end record" * 2)
    assert (b"PK\x06\x06" in data) == zip64
    file = pa.BufferReader(data)
    entries = zip_directory.read_directory(file)
    assert {
        name: (b"".join(zip_directory.read_member(file, member)), member.method)
        for name, member in entries.items()
    } == members


def test_corrupt_input_raises_bad_package():
    # These files and records are intentionally corrupted.
    valid_zip = build_zip({"a": (b"abc", zipfile.ZIP_STORED)})
    record = render_record({}, b"body", 4)
    for data in (
        b"",
        b"PK\x05\x06",
        valid_zip[:-1],
        valid_zip.replace(b"PK\x01\x02", b"...."),
    ):
        with pytest.raises(BadPackage):
            zip_directory.read_directory(pa.BufferReader(data))
    for data in (
        b"",
        record[:-1],
        record[:-8] + bytes(8),
        gzip.decompress(record)[:-6],
    ):
        with pytest.raises(BadPackage):
            parse_record(data)


def test_reads_third_party_package(spark, tmp_path):
    # Synthetic capture: an uncompressed record with chunked transfer encoding and a two-member gzip index.
    chunks = b"2\r\nhe\r\n3;x\r\nllo\r\n0\r\n\r\n"
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunks
    record = (
        b"WARC/1.0\r\nwarc-type: response\r\nContent-Type:\r\n application/http\r\n"
        b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
    )
    entry = {
        "url": "u",
        "filename": "a.warc",
        "offset": "4",
        "length": str(len(record)),
    }
    index = gzip.compress(b"!meta 0 {}\n") + gzip.compress(
        f"u)/ 2024 {json.dumps(entry)}".encode()
    )
    for name, method in (
        ("good one", zipfile.ZIP_STORED),
        ("bad", zipfile.ZIP_DEFLATED),
    ):
        members = {
            "indexes/index.cdx.gz": (index, zipfile.ZIP_DEFLATED),
            "archive/a.warc": (b"skip" + record, method),
        }
        (tmp_path / f"{name}.wacz").write_bytes(build_zip(members))
    records_df = read_records(
        read_index(list_packages(spark, f"{tmp_path}/good*.wacz"))
    )
    assert rows_of(records_df, "record_type", "payload") == [("response", b"hello")]
    with pytest.raises(Exception, match="bad.wacz: a.warc is missing, or compressed"):
        read_index(list_packages(spark, f"{tmp_path}/bad.wacz")).collect()


def test_edge_case_pages_round_trip_across_multiple_packages(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n\x00"
    long_html = "<p>long</p>" * 600_000
    rows = [
        (1, "http://a/1", warc_like_html),
        (2, "http://a/ü 2\r\nX: y", warc_like_html),
        (None, None, warc_like_html),
    ]
    rows += [
        (3, "!", None),
        (4, "", ""),
        (5, "x", long_html),
        (6, "x", "twice"),
        (6, "x", "twice"),
    ]
    packages_df = write_packages(
        create_df(spark, rows, PAGES_SCHEMA), str(tmp_path), 1, package_bytes=500
    )
    index_df = read_index(packages_df)
    records_df = resolve_revisits(read_records(index_df))
    assert rows_of(
        records_df, "page_id", "url", "record_type", "refers_to", "string(payload)"
    ) == [
        (1, "http://a/1", "revisit", 2, warc_like_html),
        (2, "http://a/%C3%BC%202%0D%0AX:%20y", "response", None, warc_like_html),
        (3, "!", "response", None, ""),
        (4, UNKNOWN_URL, "response", None, ""),
        (5, "x", "response", None, long_html),
        (6, "x", "response", None, "twice"),
        (6, "x", "response", None, "twice"),
        (None, UNKNOWN_URL, "revisit", 2, warc_like_html),
    ]
    assert rows_of(read_records(index_df.filter("url = '!'")), "page_id") == [(3,)]
    assert packages_df.count() > 3
    assert all(
        zipfile.ZipFile(path).testzip() is None for path in tmp_path.glob("*.wacz")
    )


def test_empty_payloads_are_deduplicated_as_revisits_by_default(spark, tmp_path):
    create_df(spark, [(1, "a", None), (2, "b", "")], PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    digest = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert rows_of(run_archive_round_trip(spark, str(tmp_path))) == [
        (1, 0, digest, "revisit", 2),
        (2, 0, digest, "response", None),
    ]


def test_empty_input_round_trips(spark, tmp_path):
    packages_df = write_packages(create_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert read_records(read_index(packages_df)).collect() == []


def test_sample_data_round_trips(spark, sample_dir):
    pages = rows_of(read_table(spark, sample_dir, "pages"), "page_id", "binary(html)")
    max_id_by_html = {html: page_id for page_id, html in pages}
    expected = [
        (page_id, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode())
        + (
            ("response", None)
            if max_id_by_html[html] == page_id
            else ("revisit", max_id_by_html[html])
        )
        for page_id, html in pages
    ]
    assert_same_rows(run_archive_round_trip(spark, sample_dir).collect(), expected)
