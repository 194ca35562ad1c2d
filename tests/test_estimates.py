"""Tests that each estimate is within its documented error bound of the exact result."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest

from tests.support import run_reference_query, rows_of
from tests.tables import create_df
from trendlens.analytics import estimates
from trendlens.analytics.tag_network import run_related_videos
from trendlens.sources.tables import read_snapshots


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", ["large", "awkward"])
def test_distinct_reach(spark, folders, data):
    data_dir = folders[data]
    exact_rows = run_reference_query(
        data_dir,
        """SELECT period_start, category_id, count(DISTINCT video_id), count(DISTINCT channel_title)
           FROM dated WHERE category_id IS NOT NULL GROUP BY CUBE (period_start, category_id)""",
    )
    estimated = {
        row[:2]: row[2:]
        for row in rows_of(estimates.run_distinct_reach(spark, data_dir))
    }
    assert estimated == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in exact_rows
    }


def test_reach_sketches_merge_overlapping_batches(spark, awkward_dir, tmp_path):
    snapshots_df = read_snapshots(spark, awkward_dir)
    sketches = estimates.ReachSketches(spark, str(tmp_path))
    sketches.add(snapshots_df.filter("video_id <= 'hot'"))
    sketches.add(snapshots_df.filter("video_id >= 'hot'"))
    single_batch_df = estimates.run_distinct_reach(spark, awkward_dir)
    assert rows_of(sketches.estimate()) == rows_of(single_batch_df)


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", ["large", "awkward"])
def test_view_quantiles(spark, folders, data):
    data_dir = folders[data]
    exact_rows = run_reference_query(
        data_dir,
        """SELECT category_id, week_start, list(views ORDER BY views) FROM snapshots
           WHERE category_id IS NOT NULL AND week_start IS NOT NULL AND views IS NOT NULL
           GROUP BY ALL""",
    )
    estimated = {
        row[:2]: row[2:]
        for row in rows_of(estimates.run_view_quantiles(spark, data_dir))
    }
    assert len(estimated) == len(exact_rows)
    for *group_key, views in exact_rows:
        n, min_views, *quantiles, max_views = estimated[tuple(group_key)]
        assert (n, min_views, max_views) == (len(views), views[0], views[-1])
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(bisect_left(views, value) + 1, bisect_right(views, value) + 1)
            assert any(abs(rank - probability * n) <= 0.005 * n + 1 for rank in ranks)


def assert_heavy_tags(actual_rows, exact_counts):
    totals = Counter()
    for (period, _), mentions in exact_counts.items():
        totals[period] += mentions
    for period, tag, mentions, total in actual_rows:
        assert total == totals[period]
        assert exact_counts[period, tag] >= 0.001 * total
        assert abs(mentions - exact_counts[period, tag]) <= 0.001 * total
    heavy_hitters = {
        key
        for key, mentions in exact_counts.items()
        if mentions >= 0.002 * totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in actual_rows}


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", ["large", "awkward"])
def test_heavy_hitter_tags(spark, folders, data):
    data_dir = folders[data]
    exact_rows = run_reference_query(
        data_dir,
        """SELECT period_start, tag, count(*) FROM tag_pieces
           WHERE period_start IS NOT NULL GROUP BY ALL""",
    )
    actual_rows = rows_of(estimates.run_heavy_tags(spark, data_dir))
    assert_heavy_tags(actual_rows, {row[:2]: row[2] for row in exact_rows})


def test_heavy_hitter_tags_when_cardinality_exceeds_sketch_capacity(spark):
    snapshots_df = spark.range(200_000).selectExpr(
        "DATE '2024-03-18' AS trending_date",
        "concat('rare', id, '|common', int(pow(2000, (id * 7919 % 200000) / 200000))) AS tags",
    )
    exact_counts = Counter(
        (day, tag) for day, tags in snapshots_df.collect() for tag in tags.split("|")
    )
    assert_heavy_tags(
        rows_of(estimates.find_heavy_hitter_tags(snapshots_df)), exact_counts
    )


def assert_overlaps(actual_rows, vocabularies):
    expected = {}
    for a, b in combinations(sorted(vocabularies), 2):
        union_size = len(vocabularies[a] | vocabularies[b])
        intersection_size = len(vocabularies[a] & vocabularies[b])
        expected[a, b] = pytest.approx(
            (union_size, intersection_size), abs=max(0.05 * union_size, 2)
        )
    assert {row[:2]: row[2:] for row in actual_rows} == expected
    assert all(
        0 <= shared_count <= union_size for *_, union_size, shared_count in actual_rows
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", ["large", "awkward"])
def test_category_tag_overlap(spark, folders, data):
    data_dir = folders[data]
    exact_rows = run_reference_query(
        data_dir,
        """SELECT category_id, list(DISTINCT tag)
           FROM tag_pieces JOIN categories USING (category_id) GROUP BY ALL""",
    )
    actual_rows = rows_of(estimates.run_category_tag_overlap(spark, data_dir))
    assert_overlaps(actual_rows, {category: set(tags) for category, tags in exact_rows})


def test_tag_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    tag_ranges = {
        "1": range(150_000),
        "2": range(100_000, 300_000),
        "3": range(149_990, 150_010),
    }
    snapshots_df = create_df(
        spark, "category_id a b", [(k, r[0], r[-1]) for k, r in tag_ranges.items()]
    )
    snapshots_df = snapshots_df.selectExpr(
        "category_id", "explode(sequence(a, b)) AS n"
    )
    overlap_df = estimates.estimate_category_tag_overlap(
        snapshots_df.selectExpr("category_id", "string(n) AS tags"),
        create_df(spark, "id", zip(tag_ranges)),
    )
    assert_overlaps(
        rows_of(overlap_df),
        {category: set(tags) for category, tags in tag_ranges.items()},
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_related_videos(spark, folders, data):
    data_dir = folders[data]
    exact_rows = run_reference_query(
        data_dir,
        """WITH sized AS (SELECT *, count(*) OVER (PARTITION BY video_id) AS n FROM video_tags)
           SELECT a.video_id, b.video_id, count(*) / (a.n + b.n - count(*)) AS similarity
           FROM sized AS a JOIN sized AS b ON a.tag = b.tag AND a.video_id <> b.video_id
           WHERE a.n >= 5 AND b.n >= 5 GROUP BY a.video_id, b.video_id, a.n, b.n
           HAVING similarity >= 0.6""",
    )
    actual_rows = rows_of(run_related_videos(spark, data_dir))
    assert len(set(actual_rows)) == len(actual_rows) and set(actual_rows) <= set(
        exact_rows
    )
    match_counts = Counter(video for video, *_ in exact_rows)
    assert Counter(video for video, *_ in actual_rows) == {
        v: min(n, 5) for v, n in match_counts.items()
    }
