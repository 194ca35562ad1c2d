"""Archive pages as ZIP packages in the WACZ layout, deduplicating payloads.

Each task attempt writes uniquely named packages. The manifest is committed by Spark and lists only
packages from successful attempts, so task retries never produce duplicate records.
"""

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trendlens.llm.batches import slice_batches, map_batches
from trendlens.llm.scratch import keep, write_and_reread
from trendlens.llm.tables import read_table
from trendlens.llm.warc.reading import (
    resolve_location,
    read_index,
    read_records,
    resolve_revisits,
)
from trendlens.llm.warc.records import (
    IDENTICAL_PAYLOAD_PROFILE,
    payload_digest,
    render_record,
)
from trendlens.operators.joins import join_null_safe
from trendlens.storage.workspace import temporary_location

MANIFEST = "manifest.parquet"
UNKNOWN_URL = "about:blank"
_ARCHIVE_NAME = "data.warc.gz"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_SLICE_BYTES = 4 << 20


def write_packages(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    package_bytes: int = 128 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (page_id, url, html) row and return a manifest of `package` paths.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest page_id is
    written as a response and the others as revisits referencing it. Rows tied for that ID are all
    responses, and null IDs sort lowest. Null html is treated as empty, a missing url defaults to
    UNKNOWN_URL, and invalid URL characters are percent-encoded. Other columns are ignored. Empty
    input produces no packages.
    """
    captured_at = (captured_at or datetime.now()).astimezone(timezone.utc)
    payloads_df = pages_df.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    payloads_df = payloads_df.withColumn("content", expr("unhex(sha2(payload, 256))"))
    originals_df = (
        payloads_df.filter(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("content")
        .agg(expr("max(struct(page_id, url)) AS original"), expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    is_revisit = "original IS NOT NULL AND NOT page_id <=> original.page_id"
    records_df = join_null_safe(
        payloads_df, originals_df, ["content"], "left"
    ).selectExpr(
        "page_id",
        "url",
        "content",
        "payload",
        f"IF({is_revisit}, original, NULL) AS original",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, "payload", _SLICE_BYTES)
        rows = (row for batch in slices for row in batch.to_pylist())
        for first_row in rows:
            package = f"{output_dir}/{uuid.uuid4().hex}.wacz"
            _write_package(
                package, chain([first_row], rows), package_bytes, captured_at
            )
            yield pa.record_batch({"package": [package]})

    return write_and_reread(
        map_batches(records_df, write_partition, "package string"),
        f"{output_dir}/{MANIFEST}",
    )


def _write_package(
    package: str, rows: Iterator[dict], target_bytes: int, captured_at: datetime
) -> None:
    """Write records until the archive reaches `target_bytes`, then add the index and metadata."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines = []

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for row in rows:
            headers = _build_headers(row, date)
            body = b"" if row["original"] else row["payload"]
            record = render_record(headers, body, len(row["payload"]))
            url = headers["WARC-Target-URI"]
            entry = {
                "url": url,
                "filename": _ARCHIVE_NAME,
                "offset": offset,
                "length": len(record),
            }
            index_lines.append(
                f"{_make_surt_key(url)} {timestamp} {json.dumps(entry)}\n"
            )
            yield record
            offset += len(record)
            if offset >= target_bytes:
                return

    filesystem, path = resolve_location(package)
    with filesystem.open_output_stream(path) as file, zipfile.ZipFile(
        file, "w"
    ) as zip_file:
        resources = [
            _add_zip_member(zip_file, f"archive/{_ARCHIVE_NAME}", generate_records())
        ]
        resources.append(
            _add_zip_member(
                zip_file, "indexes/index.cdxj", ["".join(sorted(index_lines)).encode()]
            )
        )
        metadata = {"profile": "data-package", "created": date, "resources": resources}
        zip_file.writestr("datapackage.json", json.dumps(metadata))


def _add_zip_member(
    zip_file: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict:
    """Write a member uncompressed to allow byte-range reads, and return its resource metadata."""
    digest = hashlib.sha256()
    with zip_file.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    size = zip_file.getinfo(path).file_size
    return {"path": path, "bytes": size, "hash": f"sha256:{digest.hexdigest()}"}


def _build_headers(row: dict, date: str) -> dict[str, object]:
    original = row["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(row, row["content"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(row["url"]),
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest(row['payload'])}",
    }
    if original:
        headers["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = _make_record_id(original, row["content"], date)
        headers["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
        headers["WARC-Refers-To-Date"] = date
    return headers


def _make_record_id(page: dict, content_hash: bytes, date: str) -> str:
    """Build a deterministic ID so a revisit can reference its response without a lookup."""
    name = f"{page['page_id']} {page['url']} {content_hash.hex()} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url or UNKNOWN_URL, safe=_URL_PUNCTUATION)


def _make_surt_key(url: str) -> str:
    """Build the SURT index sort key by reversing the URL's host, e.g. `com,example)/path`."""
    host, _, path = url.lower().split("://", 1)[-1].partition("#")[0].partition("/")
    return quote(",".join(reversed(host.split("."))), safe=",:") + ")/" + path


def run_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the packages back and return each record's metadata."""
    with temporary_location(spark, "packages") as temp_dir:
        packages_df = write_packages(read_table(spark, data_dir, "pages"), temp_dir)
        records_df = keep(
            read_records(read_index(packages_df)).drop("payload", "url"), "records"
        )
    return resolve_revisits(records_df).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
