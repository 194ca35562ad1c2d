"""Tests that merged BWTs match a full sort and repeat removal matches a brute-force reference."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest

from tests.llm.support import create_df, random_words
from tests.support import assert_same_rows, rows_of
from trendlens.llm.repeats import bwt
from trendlens.llm.repeats.removal import remove_repeats, run_repeat_removal
from trendlens.llm.tables import read_table


def reference_remove_repeats(rows, window):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(text) - window + 1):
            first_doc_ids.setdefault(text[offset : offset + window], doc_id)
    for doc_id, text in rows:
        keep_mask = bytearray(b"\1" * len(text))
        for offset in range(len(text) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[offset : offset + window]] < doc_id
            ):
                keep_mask[offset : offset + window] = bytes(window)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        yield doc_id, len(text), spans, bytes(itertools.compress(text, keep_mask))


@pytest.mark.parametrize("stride", [1, 5])
@pytest.mark.parametrize("depth", [1, 4, 9, 30])
def test_merge_sorts_rotations_and_computes_common_prefix_lengths(depth, stride):
    rng = random.Random(depth)
    shards = [bytes(rng.choices(b"\0a\xff", k=size)) for size in (1, 50, 200)] + [
        b"aa" * 9
    ] * 2
    transforms = [
        bwt.transform(np.frombuffer(shard, np.uint8), depth) for shard in shards
    ]
    prefixes = [
        (shard * (depth + 1))[start : start + depth]
        for shard, transform in zip(shards, transforms)
        for start in transform.starts
    ]
    rows, lcp = bwt.merge(transforms, depth, stride)
    merged = [prefixes[row] for row in rows]
    assert sorted(rows) == list(range(len(prefixes))) and merged == sorted(prefixes)
    exact_lcp = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in itertools.pairwise(merged)),
    ]
    assert list(lcp) == [n if n == depth else n - n % stride for n in exact_lcp]


def test_finds_repeated_windows_across_shard_boundaries():
    text = (
        np.random.default_rng(0).integers(0, 256, 3 * bwt.SHARD_BYTES).astype(np.uint8)
    )
    copy_start = 2 * bwt.SHARD_BYTES - 150
    text[copy_start : copy_start + 200] = text[
        bwt.SHARD_BYTES - 100 : bwt.SHARD_BYTES + 100
    ]
    ranks = np.arange(len(text), dtype=np.int32)
    ranks[-49:] = bwt.NO_WINDOW
    assert list(np.flatnonzero(bwt.find_repeated_windows(text, ranks, 50))) == [
        *range(copy_start, copy_start + 151)
    ]


def test_repeat_removal_matches_reference_on_sample_data(spark, sample_dir):
    rows = rows_of(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_remove_repeats(rows, 50)
    ]
    assert_same_rows(run_repeat_removal(spark, sample_dir).collect(), expected)


def test_repeat_removal_handles_skewed_buckets(spark):
    rng = random.Random(5)
    passages = [" ".join(random_words(rng, count)) for count in (3, 4, 12, 30)]
    texts = (
        " ".join(
            [
                *random_words(rng, 3),
                rng.choice(passages)[rng.randint(0, 5) :],
                str(n % 7),
            ]
        )
        for n in range(400)
    )
    rows = [(rng.randint(-100, 300), text) for text in texts]
    result_df = remove_repeats(create_df(spark, rows), window=17, bucket_bytes=3000)
    assert_same_rows(result_df.collect(), reference_remove_repeats(rows, 17))


def test_repeat_removal_matches_reference_on_edge_cases(spark):
    rng = random.Random(6)
    a, b, c, long_text = (
        " ".join(random_words(rng, count)) for count in (30, 30, 30, 40_000)
    )
    rows = [
        (1, a),
        (2, a[:49]),
        (3, a[:50]),
        (4, f"{a[:50]}{a[60:110]}!{a[:50]}"),
        (5, a[:49]),
    ]
    rows += [
        (6, None),
        (7, ""),
        (None, a),
        (None, b),
        (8, b),
        (8, b),
        (8, f"{b}!"),
        (9, c + c),
    ]
    rows += [
        (10, "é" * 40),
        (11, "é" * 26 + "è"),
        (12, "z" * 30_000),
        (13, "z" * 20_001),
    ]
    rows += [(15, long_text), (14, long_text[5000:90_000]), (16, a[-25:] + b[:25])]
    assert_same_rows(
        remove_repeats(create_df(spark, rows)).collect(),
        reference_remove_repeats(rows, 50),
    )


def test_accepts_empty_input_and_rejects_invalid_window(spark):
    assert remove_repeats(create_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_repeats(create_df(spark, []), window=7)
