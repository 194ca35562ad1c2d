"""Removes long substrings that also occur in an earlier document.

Spark shuffles passages that may share a substring into buckets of bounded size. Within each
bucket, the merged Burrows-Wheeler transform of its shards identifies the repeated substrings. A
passage too frequent for one bucket is salted across several, and the first occurrences from each
of them are compared in a subsequent pass.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from trendlens.llm.arrays import concat_ranges, find_true_runs
from trendlens.llm.batches import (
    slice_batches,
    flatten_bytes,
    list_array,
    map_batches,
    to_single_batch,
)
from trendlens.llm.documents import deduplicate_texts, text_digest, text_or_empty
from trendlens.llm.repeats.anchors import HASHED_BYTES, Anchors
from trendlens.llm.repeats.bwt import NO_WINDOW, find_repeated_windows
from trendlens.llm.scratch import Scratch, keep, scratch_space
from trendlens.llm.shared_keys import (
    compute_bucket_count,
    group_by_bucket,
    find_shared_keys,
)
from trendlens.llm.tables import read_table
from trendlens.operators.joins import join_null_safe

MAX_WINDOW = 4096
# Texts are split into overlapping chunks of this many windows, so they can be of any length.
_WINDOWS_PER_CHUNK = 8192
_SLICE_BYTES = 4 << 20
_MATCHES_SCHEMA = "digest binary, doc_id long, start long, end long, undecided binary"
_OUTPUT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    documents: DataFrame, window: int = 50, bucket_bytes: int = 1 << 18
) -> DataFrame:
    """Return doc_id, n_bytes, the removed `spans` and the `kept` bytes for each input row.

    A byte of the UTF-8 text is removed if it lies in a `window`-byte substring that also occurs in
    a row with a smaller doc_id. Matching always uses the original input. Spans are maximal,
    end-exclusive byte ranges and may split a multi-byte character. Null text is treated as empty.
    Rows with equal ids are not deduplicated against each other, and rows with a null id are
    excluded from matching. Other columns are ignored, and empty input gives empty output.
    """
    if not HASHED_BYTES <= window <= MAX_WINDOW:
        raise ValueError(
            f"window must be between {HASHED_BYTES} and {MAX_WINDOW} bytes"
        )
    documents = documents.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    eligible_docs = documents.filter(
        f"doc_id IS NOT NULL AND octet_length(text) >= {window}"
    )
    with scratch_space(documents.sparkSession, "repeats") as scratch:
        chunks = _materialize_chunks(
            _pieces(deduplicate_texts(eligible_docs), window), scratch
        )
        spans = reduce(
            DataFrame.union, _find_repeated_spans(chunks, window, bucket_bytes, scratch)
        )
        span_lists = spans.groupBy("digest").agg(
            expr("collect_list(struct(start, end)) AS spans")
        )
        first_ids = chunks.filter("start = 0").selectExpr(
            "digest", "doc_id AS first_id"
        )
        repeats_by_digest = keep(
            first_ids.join(span_lists, "digest", "left"), "repeated-spans"
        )

    full_span_expr = (
        "array(named_struct('start', 0L, 'end', bigint(octet_length(text))))"
    )
    docs_with_spans = (
        documents.withColumn("digest", text_digest())
        .join(repeats_by_digest, "digest", "left")
        .selectExpr(
            "doc_id", "text", f"IF(doc_id > first_id, {full_span_expr}, spans) AS spans"
        )
    )
    return map_batches(docs_with_spans, _remove_spans, _OUTPUT_SCHEMA)


def _pieces(texts: DataFrame, window: int) -> DataFrame:
    start_expr = (
        f"explode(sequence(0, length(text) - {window}, {_WINDOWS_PER_CHUNK})) AS start"
    )
    return (
        texts.withColumn("text", col("text").cast("binary"))
        .selectExpr("*", start_expr)
        .withColumn(
            "text",
            expr(f"substring(text, start + 1, {_WINDOWS_PER_CHUNK + window - 1})"),
        )
    )


def _materialize_chunks(chunks: DataFrame, scratch: Scratch) -> DataFrame:
    """Store chunks with unique `node` ids. `digest` and `start` locate each in its source text."""
    node = monotonically_increasing_id().alias("node")
    return scratch.store(chunks.select("digest", "doc_id", "start", "text", node))


def _find_repeated_spans(
    chunks: DataFrame, window: int, bucket_bytes: int, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield the repeated spans found in each pass, keyed by text digest."""
    anchors = Anchors(window, max(window // 2 // HASHED_BYTES, 1) * HASHED_BYTES)
    while True:
        passages = group_by_bucket(
            _bucket_passages(chunks, anchors, bucket_bytes, scratch)
        )
        matches = passages.applyInArrow(
            lambda bucket: _find_bucket_repeats(bucket, window), _MATCHES_SCHEMA
        )
        matches = scratch.store(matches)
        yield matches.filter("undecided IS NULL").select("digest", "start", "end")
        undecided = matches.filter("undecided IS NOT NULL").withColumnRenamed(
            "undecided", "text"
        )
        if undecided.isEmpty():
            return
        # Full-window anchors filter out the unique text around a frequent passage, and doubling
        # the bucket size guarantees that the loop terminates.
        chunks = _materialize_chunks(undecided, scratch)
        anchors = Anchors(window, window)
        bucket_bytes *= 2


def _bucket_passages(
    chunks: DataFrame, anchors: Anchors, bucket_bytes: int, scratch: Scratch
) -> DataFrame:
    """Assign passages with shared anchors to a `bucket`, setting `split` if the owner is salted."""
    _, ranges = find_shared_keys(chunks, anchors, scratch)
    ranges = ranges.withColumnRenamed("start", "offset")
    num_buckets = compute_bucket_count(ranges, "bytes", bucket_bytes)
    salt_counts = ranges.groupBy("owner").agg(
        expr(f"ceil(2 * sum(bytes) / {bucket_bytes}) AS lanes")
    )
    return (
        join_null_safe(ranges, salt_counts, ["owner"])
        .join(chunks, "node")
        .selectExpr(
            f"int(pmod(hash(owner) + pmod(hash(doc_id), lanes), {num_buckets})) AS bucket",
            "lanes > 1 AS split",
            "digest",
            "doc_id",
            "bigint(start + offset) AS start",
            "substring(text, offset + 1, bytes) AS text",
        )
    )


def _find_bucket_repeats(bucket: pa.Table, window: int) -> pa.Table:
    """Return a bucket's repeated spans, plus the `undecided` text that needs another pass."""
    passages = to_single_batch(bucket)
    text, offsets = flatten_bytes(passages["text"])
    lengths = np.diff(offsets)
    passage_ranks = np.unique(passages["doc_id"].to_numpy(), return_inverse=True)[1]
    ranks = np.repeat(passage_ranks.astype(np.int32), lengths)
    ranks[
        concat_ranges(offsets[1:] - window + 1, np.full(len(lengths), window - 1))
    ] = NO_WINDOW
    is_repeated = find_repeated_windows(text, ranks, window)
    is_split = np.repeat(passages["split"].to_numpy(zero_copy_only=False), lengths)

    repeated_runs = find_true_runs(is_repeated)
    undecided_runs = find_true_runs(is_split & ~is_repeated & (ranks != NO_WINDOW))
    undecided = [
        text[pos : pos + count + window - 1].tobytes()
        for pos, count in zip(*undecided_runs)
    ]
    positions, counts = map(np.concatenate, zip(repeated_runs, undecided_runs))
    row_indices = np.searchsorted(offsets, positions, side="right") - 1
    starts = (
        passages["start"].to_numpy()[row_indices] + positions - offsets[row_indices]
    )
    return pa.table(
        {
            "digest": passages["digest"].take(row_indices),
            "doc_id": passages["doc_id"].take(row_indices),
            "start": starts,
            "end": starts + counts + window - 1,
            "undecided": pa.array(
                [None] * len(repeated_runs[0]) + undecided, pa.binary()
            ),
        }
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's overlapping or adjacent spans and remove them from the text."""
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        merged_spans = []
        offsets = [0]
        cleaned_texts = []
        sizes = []
        texts = batch["text"].cast(pa.binary()).to_pylist()
        for text, spans in zip(texts, batch["spans"].to_pylist()):
            parts, cursor = [], 0
            for start, end in sorted(
                (span["start"], span["end"]) for span in spans or ()
            ):
                if start > cursor or not parts:
                    parts.append(text[cursor:start])
                    merged_spans.append({"start": start})
                cursor = merged_spans[-1]["end"] = max(cursor, end)
            cleaned_texts.append(b"".join([*parts, text[cursor:]]))
            offsets.append(len(merged_spans))
            sizes.append(len(text))
        spans = list_array(
            pa.array(merged_spans, pa.struct({"start": "int64", "end": "int64"})),
            offsets,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "spans": spans,
                "kept": cleaned_texts,
            }
        )


def run_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for substring deduplication with a 50-byte window."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
