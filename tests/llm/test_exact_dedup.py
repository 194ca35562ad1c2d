"""Test block-based exact deduplication against reference implementations."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.llm.support import assert_matches_corpus_sql, create_df
from tests.support import assert_same_rows, rows_of
from trendlens.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    run_exact_duplicates,
)


def reference_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text).hexdigest()


def test_sample_matches_sql(spark, sample_dir):
    result_df = run_exact_duplicates(spark, sample_dir)
    assert_matches_corpus_sql(result_df, "exact_duplicates", sample_dir)


def test_edge_case_texts_and_large_duplicate_group(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aAb", k=rng.randint(0, 9))) for _ in range(400)]
    texts += [
        None,
        "",
        "É",
        "é",
        "İ",
        "a\x00",
        "abab",
        "ababab",
        "abababab",
        *["Crowd"] * 600,
    ]
    rows = [*enumerate(texts), (None, "crowd"), (None, "alone"), (None, "Alone")]
    rows += [(5000, "twice"), (5000, "twice"), (5000, "other")]
    result_df = exact_duplicates(create_df(spark, rows), block_bytes=2)
    assert_same_rows(result_df.collect(), reference_exact_duplicates(rows))


def test_hash_collisions_do_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(
        F, "hash", lambda column: pmod(xxhash64(column), lit(2)).cast("int")
    )
    rows = list(enumerate(["abcd", "cdab", "abcd", "abc", "ab", "abdc", "dcba", "ABC"]))
    result_df = exact_duplicates(create_df(spark, rows), block_bytes=2)
    assert_same_rows(result_df.collect(), reference_exact_duplicates(rows))


def test_long_texts_that_differ_in_one_byte(spark):
    long_text = "Word " * 400_000
    rows = [
        (1, long_text),
        (2, long_text.upper()),
        (3, long_text[:-1] + "!"),
        (4, long_text + " "),
    ]
    result_df = exact_duplicates(create_df(spark, rows), block_bytes=1 << 18)
    assert_same_rows(result_df.collect(), reference_exact_duplicates(rows))


def test_empty_input(spark):
    assert exact_duplicates(create_df(spark, [])).collect() == []


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [(1, "a"), (2, "A"), (2, "A"), (1, "b"), (None, "c"), (3, None), (4, "")]
    documents_df = create_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert rows_of(deduplicated_df, "doc_id", "text") == [
        (1, "b"),
        (2, "A"),
        (4, ""),
        (None, "c"),
    ]
