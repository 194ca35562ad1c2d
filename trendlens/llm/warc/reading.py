"""Read WARC records directly from ZIP packages without extracting them.

The package indexes are loaded into a DataFrame that can be filtered as usual. The matching records
are then fetched by byte range, so many tasks can read one large package in parallel. Packages are
opened through PyArrow filesystems.
"""

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from trendlens.llm.batches import map_batches
from trendlens.llm.warc import zip_directory
from trendlens.llm.warc.records import GZIP_WINDOW, parse_record, payload_digest
from trendlens.llm.warc.zip_directory import BadPackage
from trendlens.sources.raw_files import ARROW_SCHEME

_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_READ_RANGE_BYTES = 4 << 20
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 10_000
_INDEX_SCHEMA = pa.schema(
    {
        "package": "string",
        "url": "string",
        "timestamp": "string",
        "offset": "i8",
        "length": "i8",
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": "string",
        "record_type": "string",
        "url": "string",
        "page_id": "string",
        "refers_to_record": "string",
        "payload_digest": "string",
        "payload": "binary",
    }
)


def resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location (not percent-encoded) to a PyArrow filesystem and path."""
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub(*ARROW_SCHEME, quote(location, safe=":/@")))


def list_packages(spark: SparkSession, pattern: str) -> DataFrame:
    """List the files matching a path or glob in a `package` column.

    For a directory created by `write_packages`, read its manifest instead, which excludes orphaned
    files from failed tasks.
    """
    files_df = spark.read.format("binaryFile").load(pattern)
    return files_df.select(col("path").alias("package"))


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return each indexed record's package, url, timestamp, offset in the package and length."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["package"].to_pylist())
        entries = (entry for path in paths for entry in _read_index_entries(path))
        while rows := list(islice(entries, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, _INDEX_SCHEMA)

    partitioned_df = (
        packages_df.select("package")
        .dropna()
        .repartition(_get_partition_count(packages_df), "package")
    )
    return map_batches(partitioned_df, read_partition, from_arrow_schema(_INDEX_SCHEMA))


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the records referenced by the index rows. A corrupt record raises BadPackage.

    Columns: record_id, record_type, url, page_id, refers_to_record, payload_digest, payload and
    payload_bytes. Revisit records have a null payload and take their digest from the WARC header;
    all other digests are computed from the payload.
    """
    offset_bucket = expr(f"offset div {_READ_RANGE_BYTES}")
    ranges_df = index_df.select("package", "offset", "length")
    ranges_df = ranges_df.repartition(
        _get_partition_count(index_df), "package", offset_bucket
    )
    sorted_df = ranges_df.sortWithinPartitions("package", "offset")
    return map_batches(
        sorted_df, _fetch_records, from_arrow_schema(_RECORDS_SCHEMA)
    ).withColumns(
        {
            "page_id": col("page_id").try_cast("long"),
            "payload_bytes": F.length("payload").cast("long"),
        }
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Join each revisit to its response to get the payload columns and page_id (as `refers_to`).

    These columns are null if the referenced response is not in `records_df`.
    """
    payload_cols = [
        name for name in ("payload", "payload_bytes") if name in records_df.columns
    ]
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses_df = records_df.where("record_type = 'response'").dropDuplicates(
        ["record_id"]
    )
    targets_df = responses_df.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_cols
    )
    revisits_df = (
        records_df.where(is_revisit)
        .drop(*payload_cols)
        .join(targets_df, "refers_to_record", "left")
    )
    return records_df.where(~is_revisit).unionByName(
        revisits_df, allowMissingColumns=True
    )


def _get_partition_count(df: DataFrame) -> int:
    """Return an explicit partition count so AQE won't coalesce small but I/O-heavy partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    filesystem, path = resolve_location(package)
    with filesystem.open_input_file(path) as file:
        try:
            yield file
        except BadPackage as error:
            raise BadPackage(f"{package}: {error}") from error


def _read_index_entries(package: str) -> Iterator[dict]:
    with _open_package(package) as file:
        members = zip_directory.read_directory(file)
        indexes = [
            member for name, member in members.items() if name.endswith(_INDEX_SUFFIXES)
        ]
        if not indexes:
            raise BadPackage("there is no index")
        archives = {
            name.removeprefix("archive/"): (
                zip_directory.data_offset(file, member),
                member,
            )
            for name, member in members.items()
            if name.startswith("archive/") and member.method == zip_directory.STORED
        }
        for index in indexes:
            chunks = zip_directory.read_member(file, index)
            for line in _iter_lines(
                _decompress_gzip(chunks) if index.name.endswith(".gz") else chunks
            ):
                if line.strip() and not line.startswith(b"!"):
                    yield {"package": package, **_parse_index_entry(line, archives)}


def _parse_index_entry(
    line: bytes, archives: dict[str, tuple[int, zip_directory.Member]]
) -> dict:
    """Parse a CDXJ index line consisting of a sort key, a timestamp and a JSON object."""
    try:
        _, timestamp, json_block = line.decode().split(" ", 2)
        fields = json.loads(json_block)
        filename = fields["filename"]
        offset = int(fields["offset"])
        length = int(fields["length"])
    except (KeyError, ValueError) as error:
        raise BadPackage(f"unreadable index line {line[:200]!r}") from error
    if filename not in archives:
        raise BadPackage(
            f"{filename} is missing, or compressed so that it has no byte ranges"
        )
    data_start, member = archives[filename]
    if not 0 <= offset <= offset + length <= member.stored_size:
        raise BadPackage(f"the index points outside {filename}")
    byte_range = {"offset": data_start + offset, "length": length}
    return {"url": fields.get("url"), "timestamp": timestamp, **byte_range}


def _decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(GZIP_WINDOW)


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ranges = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    rows, buffered_bytes = [], 0
    for package, package_ranges in groupby(ranges, itemgetter(0)):
        with _open_package(package) as file:
            for _, offset, length in package_ranges:
                rows.append(_parse_record_row(file.read_at(length, offset)))
                buffered_bytes += length + len(rows[-1]["payload"] or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _parse_record_row(data: bytes) -> dict:
    headers, payload = parse_record(data)
    is_revisit = headers.get("warc-type") == "revisit"
    header_digest = headers.get("warc-payload-digest", "").rpartition(":")[2]
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "page_id": headers.get("warc-page-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": header_digest if is_revisit else payload_digest(payload),
        "payload": None if is_revisit else payload,
    }
