"""Test the corpus pipeline end to end, including edge-case rows."""

import random

import corpus_pipeline
from tests.llm.support import create_df, random_words
from tests.support import rows_of
from trendlens.llm.scratch import keep

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_returns_expected_rows(spark):
    rng = random.Random(0)
    a, b, c, long_text = (
        " ".join(random_words(rng, count)) for count in (100, 100, 100, 30_000)
    )
    rows = [
        (1, None, "en", "x", None),
        (2, "", None, None, 0),
        (3, "1 2 3", "en", "x", 5),
    ]
    rows += [
        (4, a, "en", "x", 1),
        (5, a.upper(), "en", "y", 1),
        (5, a.upper(), "en", "y", 1),
    ]
    rows += [
        (6, b, None, None, 1),
        (7, f"{b} more", "en", "x", 1),
        (None, c, "en", "y", 1),
    ]
    df = input_df = create_df(
        spark, [*rows, (8, long_text, "en", "x", 1)], DOCUMENTS_SCHEMA
    )
    expected_by_stage = [
        [4, 5, 5, 6, 7, 8, None],
        [5, 6, 7, 8, None],
        [5, 6, 8, None],
        *[[5, 5, 5, 6, 6, 6, 8, None, None, None]] * 2,
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=True
    ):
        assert df.dtypes == input_df.dtypes
        df = keep(stage(spark, df, ""), name)
        assert [doc_id for (doc_id,) in rows_of(df, "doc_id")] == expected_ids
    assert df.columns == ["doc_id", "n_tokens", "ids"]


def test_empty_input(spark, tmp_path):
    create_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
