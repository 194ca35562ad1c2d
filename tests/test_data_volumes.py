"""Tests for shuffle and storage sizes, using synthetic videos whose text repeats across days."""

import gzip
import json
import random
import string
from pathlib import Path

import pytest

from tests.support import rows_of
from tests.tables import make_snapshot, write_tables
from trendlens.archive.keyed import run_upsert_feed
from trendlens.archive.loading import run_load_typed_snapshots
from trendlens.models.recommendations import suggest_tags
from trendlens.operators import repeated_keys
from trendlens.plans.step_tables import run_typed_json_export

VIDEOS, DAYS, LETTERS = 600, 14, 1000
TEXT_BYTES = VIDEOS * DAYS * LETTERS


@pytest.fixture(scope="module")
def wordy_dir(tmp_path_factory):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(string.ascii_lowercase, k=LETTERS)) for _ in range(VIDEOS)
    ]
    rows = [
        make_snapshot(f"v{n}", day, day, likes=1, dislikes=0, description=text)
        for day in range(DAYS)
        for n, text in enumerate(texts)
    ]
    return write_tables(tmp_path_factory.mktemp("wordy"), rows)


def list_shuffle_files(spark) -> set[Path]:
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = (Path(local_dir.toString()) for local_dir in block_manager.localDirs())
    return {
        path for local_dir in local_dirs for path in local_dir.rglob("shuffle_*.data")
    }


def measure_shuffle_bytes(spark, job, *args):
    files_before = list_shuffle_files(spark)
    result_df = job(spark, *args)
    # java.io.File.length() returns 0 if the shuffle file has since been cleaned up.
    new_files = (
        spark._jvm.java.io.File(str(path))
        for path in list_shuffle_files(spark) - files_before
    )
    return result_df, sum(file.length() for file in new_files)


@pytest.mark.parametrize(("words", "spared"), [(1, 0), (1 << 19, 990)])
def test_duplicate_keys_are_never_classified_as_unique(
    spark, monkeypatch, words, spared
):
    monkeypatch.setattr(repeated_keys, "_BITMAP_WORDS", words)
    df = spark.range(1100).selectExpr("id", "IF(id < 100, nullif(id % 50, 0), id) AS k")
    unique_rows, possible_duplicates = map(
        rows_of, repeated_keys.split_duplicate_keys(df, ["k"])
    )
    assert sorted(unique_rows + possible_duplicates) == rows_of(df)
    assert len(unique_rows) >= spared and all(
        row_id >= 100 for row_id, _ in unique_rows
    )


def test_upsert_shuffles_fraction_of_input_size(spark, wordy_dir):
    stored_df, shuffle_bytes = measure_shuffle_bytes(spark, run_upsert_feed, wordy_dir)
    assert rows_of(stored_df, "count(*)", "sum(length(description))") == [
        (VIDEOS * DAYS, TEXT_BYTES)
    ]
    assert shuffle_bytes < 0.3 * TEXT_BYTES


def test_suggest_tags_stays_within_max_result_size_with_many_tags(spark):
    usage_df = spark.range(100_000).selectExpr(
        "string(id % 200) AS channel_title",
        "IF(id < 2000, concat(id % 20, '-', id div 200), string(id)) AS tag",
        "1L AS count",
    )
    conf = spark.sparkContext._jsc.sc().conf()
    conf.set("spark.driver.maxResultSize", "16m")
    try:
        suggestions = rows_of(
            suggest_tags(usage_df.coalesce(1), 5, 5), "channel_title", "position"
        )
    finally:
        conf.remove("spark.driver.maxResultSize")
    assert suggestions == sorted(
        (str(n), rank) for n in range(200) for rank in range(1, 6)
    )


def test_json_export_compresses_to_fraction_of_input_size(spark, wordy_dir, tmp_path):
    stored_df = run_typed_json_export(spark, wordy_dir, f"{tmp_path}/out")
    assert rows_of(stored_df, "count(*)", "sum(length(description))") == [
        (VIDEOS * DAYS, TEXT_BYTES)
    ]
    gzip_parts = [path.read_bytes() for path in tmp_path.glob("out/part-*")]
    assert sum(map(len, gzip_parts)) < 0.2 * TEXT_BYTES
    records = [
        json.loads(line)
        for part in gzip_parts
        for line in gzip.decompress(part).splitlines()
    ]
    assert [list(record) for record in records] == [stored_df.columns] * (VIDEOS * DAYS)


def test_partitioned_load_shuffles_and_stores_less_than_input_size(
    spark, wordy_dir, tmp_path
):
    stored_df, shuffle_bytes = measure_shuffle_bytes(
        spark, run_load_typed_snapshots, wordy_dir, tmp_path
    )
    assert rows_of(stored_df, "count(*)", "sum(length(description))") == [
        (VIDEOS * DAYS, TEXT_BYTES)
    ]
    file_sizes = [path.stat().st_size for path in tmp_path.glob("accepted/*/*/part-*")]
    assert len(file_sizes) == DAYS
    assert shuffle_bytes < 0.3 * TEXT_BYTES and sum(file_sizes) < 0.7 * TEXT_BYTES
