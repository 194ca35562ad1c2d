"""Splits large multiline CSV files into small parts in parallel, without shuffling their content.

A block alone does not reveal whether it starts inside a quoted field. However, quotes come in
pairs, including doubled ones, so a line break ends a record if and only if an even number of quotes
precede it. The first pass counts the quotes in each block to locate record boundaries, and the
second reads the byte ranges between them. Compressed and backslash-escaped files are not
splittable, so each is read sequentially by a single task, one block at a time.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_replace

from trendlens.shipping import ship_library
from trendlens.sources.csv_text import Escape
from trendlens.sources.raw_files import ARROW_SCHEME

COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst)\z"

_BLOCKS_PER_TASK = 8
_HEADER_BYTES = 4096
_PARTS_SCHEMA = "file string, content binary"
_BLOCKS_SCHEMA = (
    "file string, size long, stop long, quotes long, end_if_even long, end_if_odd long"
)

_Batches = Iterator[pa.RecordBatch]


def split_into_parts(files: DataFrame, block_bytes: int, escape: Escape) -> DataFrame:
    """Split files, given by `file` URI and `size`, into parts of a header and complete records."""
    ship_library(files.sparkSession)
    is_unsplittable = col("file").rlike(COMPRESSED_SUFFIX_PATTERN) | lit(
        escape is Escape.BACKSLASH
    )
    blocks = files.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {block_bytes}L)) AS start"
    )
    num_partitions = max(
        blocks.count() // _BLOCKS_PER_TASK,
        files.sparkSession.sparkContext.defaultParallelism,
    )

    def repartition_with_uri(df: DataFrame) -> DataFrame:
        with_uri = df.withColumn("uri", regexp_replace("file", *ARROW_SCHEME))
        return with_uri.repartition(num_partitions)

    blocks = blocks.filter(~is_unsplittable).selectExpr(
        "*", f"least(start + {block_bytes}, size) stop"
    )
    preceding_window = """OVER (PARTITION BY file ORDER BY stop
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    last_record_end = f"""CASE WHEN stop = size THEN size
                               WHEN sum(quotes) {preceding_window} & 1 = 1 THEN end_if_odd
                               ELSE end_if_even END"""
    ranges = (
        repartition_with_uri(blocks)
        .mapInArrow(_inspect_blocks, _BLOCKS_SCHEMA)
        .selectExpr("file", f"{last_record_end} AS stop")
        .filter("stop IS NOT NULL")
        .selectExpr(
            "file", f"coalesce(max(stop) {preceding_window}, 0) AS start", "stop"
        )
    )
    read_unsplittable = partial(
        _read_sequentially, block_bytes=block_bytes, escape=escape
    )
    sequential_parts = repartition_with_uri(files.filter(is_unsplittable)).mapInArrow(
        read_unsplittable, _PARTS_SCHEMA
    )
    return (
        repartition_with_uri(ranges)
        .mapInArrow(_read_ranges, _PARTS_SCHEMA)
        .union(sequential_parts)
    )


def _inspect_blocks(batches: _Batches) -> _Batches:
    for row, file in _open_files(batches, "open_input_file"):
        data = file.read_at(row["stop"] - row["start"], row["start"])
        line_ends, odd_parity = _find_line_ends(data)
        block_stats = {
            "size": row["size"],
            "stop": row["stop"],
            "quotes": data.count(b'"'),
        }
        for name, candidates in {
            "end_if_even": line_ends[~odd_parity],
            "end_if_odd": line_ends[odd_parity],
        }.items():
            block_stats[name] = (
                row["start"] + int(candidates[-1]) if len(candidates) else None
            )
        arrays = {
            name: pa.array([value], pa.int64()) for name, value in block_stats.items()
        }
        yield pa.record_batch({"file": [row["file"]], **arrays})


def _read_ranges(batches: _Batches) -> _Batches:
    for row, file in _open_files(batches, "open_input_file"):
        header = (
            next(_iter_record_chunks(file, _HEADER_BYTES, Escape.DOUBLED))
            if row["start"]
            else b""
        )
        content = header + file.read_at(row["stop"] - row["start"], row["start"])
        yield pa.record_batch({"file": [row["file"]], "content": [content]})


def _read_sequentially(batches: _Batches, block_bytes: int, escape: Escape) -> _Batches:
    for row, stream in _open_files(batches, "open_input_stream"):
        chunks = _iter_record_chunks(stream, block_bytes, escape)
        header = next(chunks)
        for chunk in chunks:
            yield pa.record_batch({"file": [row["file"]], "content": [header + chunk]})


def _open_files(
    batches: _Batches, open_method: str
) -> Iterator[tuple[dict, pa.NativeFile]]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = FileSystem.from_uri(row["uri"])
        with getattr(filesystem, open_method)(path) as file:
            yield row, file


def _iter_record_chunks(
    stream: pa.NativeFile, block_bytes: int, escape: Escape
) -> Iterator[bytes]:
    """Yield the header, followed by at least one chunk of complete records."""
    buffer, header_emitted = b"", False
    while block := stream.read(block_bytes):
        buffer += block
        masked = buffer
        if escape is Escape.BACKSLASH:
            masked = buffer.replace(b"\\\\", b"..").replace(b'\\"', b"..")
        line_ends, odd_parity = _find_line_ends(masked)
        if len(line_ends := line_ends[~odd_parity]):
            start = 0 if header_emitted else line_ends[0]
            if not header_emitted:
                yield buffer[:start]
            yield buffer[start : line_ends[-1]]
            buffer = buffer[line_ends[-1] :]
            header_emitted = True
    yield from (buffer, b"")


def _find_line_ends(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset after each line break and whether an odd number of quotes precede it."""
    byte_values = np.frombuffer(data, np.uint8)
    newline_offsets = np.flatnonzero(byte_values == ord("\n"))
    quotes_before = np.searchsorted(
        np.flatnonzero(byte_values == ord('"')), newline_offsets
    )
    return newline_offsets + 1, (quotes_before & 1).astype(bool)
