"""Trains the PII tagger on a bounded sample, then scans the full text of every document."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length, lit, xxhash64

from trendlens.llm.batches import map_column
from trendlens.llm.documents import sample_excerpts, text_or_empty
from trendlens.llm.pii.examples import generate_labelled_example
from trendlens.llm.pii.patterns import (
    KINDS,
    Span,
    sort_spans,
    is_valid,
    find_standard_spans,
)
from trendlens.llm.pii.tagger import Tagger
from trendlens.llm.tables import read_table

_SLICE_BYTES = 1 << 20
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": "string", "start": "i8", "end": "i8", "standard": "bool"})
)
_OUTPUT_FIELDS = (
    "spans array<struct<kind: string, start: long, end: long, standard: boolean>>"
)


def train_tagger(
    labelled_df: DataFrame,
    max_examples: int = 5000,
    max_chars: int = 5000,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on `text` and `spans` (kind, start, end), treating null spans as empty.

    Samples at most `max_examples` rows, skipping texts longer than `max_chars`.
    """
    eligible_df = labelled_df.select("text", "spans").filter(
        length("text") <= max_chars
    )
    sample = eligible_df.orderBy(xxhash64(lit(seed), "text"), "text", "spans").take(
        max_examples
    )
    examples = [
        (text, [Span(span.kind, span.start, span.end) for span in spans or ()])
        for text, spans in sample
    ]
    return Tagger(examples, seed=seed)


def bootstrap_tagger(
    documents: DataFrame,
    max_examples: int = 1500,
    excerpt_chars: int = 400,
    seed: int = 0,
) -> Tagger:
    """Train a tagger without manual labels, using examples from `generate_labelled_example`.

    Samples at most `max_examples` excerpts of up to `excerpt_chars` characters. Excerpts are
    reused if the corpus is small.
    """
    fraction = 2 * max_examples / max(documents.count(), 1)
    sample_df = sample_excerpts(documents, fraction, excerpt_chars, seed).orderBy(
        "draw", "text"
    )
    excerpts = [row.text for row in sample_df.take(max_examples)]
    rng = random.Random(seed)
    oversampled = excerpts * (max_examples // max(len(excerpts), 1))
    return Tagger(
        [generate_labelled_example(excerpt, rng) for excerpt in oversampled], seed=seed
    )


def detect_pii(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's doc_id and `spans` (kind, start, end, standard), sorted by kind and start.

    Values in a standard format are always detected. Tagger predictions are added if they overlap
    no standard span, have no adjacent alphanumeric character and pass validation for their kind.
    Offsets are in code points with an exclusive end. Null text is treated as empty and has no
    spans. Each row is processed independently on its full text. Other columns are ignored, and
    empty input produces empty output.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)

    def detect_spans(column: pa.Array) -> list[pa.Array]:
        texts = column.to_pylist()
        return [
            pa.array(
                map(_merge_spans, texts, broadcast_tagger.value.tag(texts)), _SPANS_TYPE
            )
        ]

    texts_df = documents.select("doc_id", text_or_empty().alias("text"))
    return map_column(texts_df, "text", detect_spans, _OUTPUT_FIELDS, _SLICE_BYTES)


def _merge_spans(text: str, proposed: Sequence[Span]) -> list[tuple]:
    standard_spans = set(find_standard_spans(text))
    standard_mask = bytearray(len(text) if proposed else 0)
    for _, start, end in standard_spans if proposed else ():
        standard_mask[start:end] = b"\1" * (end - start)
    accepted_spans = [
        Span(kind, start, end)
        for kind, start, end in proposed
        if not any(standard_mask[start:end])
        and not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
        and is_valid(kind, text[start:end])
    ]
    return [
        (*span, span in standard_spans)
        for span in sort_spans([*standard_spans, *accepted_spans])
    ]


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the standard spans, plus all spans."""
    documents = read_table(spark, data_dir, "documents")
    pii_df = detect_pii(documents, bootstrap_tagger(documents))
    spans_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    return pii_df.withColumn("base", expr("filter(spans, s -> s.standard)")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in KINDS
        ),
        f"sha2({spans_template.format('base')}, 256) AS base_sha256",
        f"{spans_template.format('spans')} AS spans",
    )
