"""Test that models beat baselines on held-out days, avoid data leakage and handle small inputs."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, when

from tests.support import run_reference_query, rows_of
from tests.tables import make_snapshot, create_typed_df, write_tables
from trendlens.models import (
    category,
    curves,
    forecast,
    longevity,
    recommendations,
    topics,
)
from trendlens.registry import find_jobs
from trendlens.sources.snapshots import COUNTER_COLUMNS
from trendlens.sources.tables import read_categories, read_snapshots

FIRST_ROWS_SQL = """
    SELECT video_id, category_id, category_id IN (SELECT category_id FROM categories) AS listed,
           (SELECT max(trending_date) FROM dated) - trending_date < 30 AS recent
    FROM dated
    QUALIFY row_number() OVER (
        PARTITION BY video_id ORDER BY trending_date, category_id, title, tags) = 1"""


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", ["large", "awkward"])
def test_categories_are_predicted_for_new_and_unlisted_videos(spark, folders, data):
    data_dir = folders[data]
    videos = run_reference_query(data_dir, FIRST_ROWS_SQL)
    train_counts = Counter(
        label for _, label, listed, recent in videos if listed and not recent
    )
    predictions = rows_of(category.run_predict_video_category(spark, data_dir))
    assert Counter(row[:3] for row in predictions) == Counter(
        (video_id, label, "held_out" if listed else "unlisted")
        for video_id, label, listed, recent in videos
        if recent or not listed
    )
    assert {row[3] for row in predictions} <= set(train_counts)
    if train_counts.total() >= 1000:
        held_out = [
            (label, pred)
            for _, label, reason, pred in predictions
            if reason == "held_out"
        ]
        majority_class = train_counts.most_common(1)[0][0]
        accuracy_gain = np.mean(
            [
                int(label == pred) - int(label == majority_class)
                for label, pred in held_out
            ]
        )
        assert accuracy_gain >= 0.25


def test_category_prediction_has_no_label_leakage(spark, sample_dir):
    snapshots_df = read_snapshots(spark, sample_dir)
    categories_df = read_categories(spark, sample_dir)
    columns = ("video_id", "predicted_category_id")
    predictions = rows_of(
        category.predict_video_category(snapshots_df, categories_df), *columns
    )
    is_scored = col("video_id").isin([video_id for video_id, _ in predictions])
    # Prefixing makes the ids unlisted but preserves their order, so each video keeps its first row.
    masked_category = when(is_scored, concat(lit("?"), "category_id")).otherwise(
        col("category_id")
    )
    masked_df = category.predict_video_category(
        snapshots_df.withColumn("category_id", masked_category), categories_df
    )
    assert rows_of(masked_df, *columns) == predictions


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", ["large", "awkward"])
def test_forecast_beats_naive_baseline(spark, folders, data):
    data_dir = folders[data]
    expected = run_reference_query(
        data_dir,
        """WITH days AS (SELECT * FROM daily_views WHERE views > 0)
           SELECT today.*, tomorrow.views FROM days AS today LEFT JOIN days AS tomorrow
             ON today.video_id = tomorrow.video_id
             AND today.trending_date + 1 = tomorrow.trending_date
           WHERE (SELECT max(trending_date) FROM days) - today.trending_date < 28""",
    )
    forecasts = rows_of(forecast.run_forecast_next_day_views(spark, data_dir))
    assert Counter(row[:4] for row in forecasts) == Counter(expected)
    assert all(0 < row[4] < math.inf for row in forecasts)
    log_views = np.log([row[2:] for row in forecasts if row[3] is not None])
    if len(log_views) >= 1000:
        baseline, actual, predicted = log_views.T
        assert (
            np.abs(predicted - actual).mean() <= 0.55 * np.abs(baseline - actual).mean()
        )


def test_forecast_ignores_future_data(spark, sample_dir):
    snapshots_df = read_snapshots(spark, sample_dir)
    original = forecast.forecast_next_day_views(snapshots_df).collect()
    first_day = min(row.trending_date for row in original)
    inflated_views = expr(f"IF(trending_date > DATE '{first_day}', 3 * views, views)")
    perturbed = forecast.forecast_next_day_views(
        snapshots_df.withColumn("views", inflated_views)
    ).collect()

    def get_first_day_forecasts(rows):
        return {
            row.video_id: row.predicted_views
            for row in rows
            if row.trending_date == first_day
        }

    assert get_first_day_forecasts(perturbed) == pytest.approx(
        get_first_day_forecasts(original)
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", ["large", "awkward"])
def test_longevity_prediction_meets_auc_threshold(spark, folders, data):
    data_dir = folders[data]
    expected = run_reference_query(
        data_dir,
        """SELECT video_id, debut, bool_or(trending_date - debut BETWEEN 7 AND 13)
           FROM (SELECT *, min(trending_date) OVER (PARTITION BY video_id) AS debut FROM dated)
           WHERE (SELECT max(trending_date) FROM dated) - debut BETWEEN 13 AND 42 GROUP BY ALL""",
    )
    predictions = rows_of(longevity.run_predict_long_trending(spark, data_dir))
    assert Counter(row[:3] for row in predictions) == Counter(expected)
    assert all(0 <= row[3] <= 1 for row in predictions)
    if len(predictions) >= 1000:
        labels = np.array([row[2] for row in predictions])
        ranks = pd.Series([row[3] for row in predictions]).rank()
        roc_auc = (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
        assert roc_auc >= 0.7


def test_longevity_prediction_ignores_future_counters(spark, sample_dir):
    snapshots_df = read_snapshots(spark, sample_dir)
    original_df = longevity.predict_long_trending(snapshots_df)
    first_date_expr = "min(trending_date) OVER (PARTITION BY video_id)"
    masked_counters = {
        name: expr(f"IF(trending_date = {first_date_expr}, {name}, NULL)")
        for name in COUNTER_COLUMNS
    }
    masked_df = longevity.predict_long_trending(
        snapshots_df.withColumns(masked_counters)
    )
    columns = ("video_id", "probability")
    assert dict(rows_of(masked_df, *columns)) == pytest.approx(
        dict(rows_of(original_df, *columns))
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", ["large", "awkward"])
def test_view_curves_form_four_compact_clusters(spark, folders, data):
    data_dir = folders[data]
    first_week_views = run_reference_query(
        data_dir,
        """SELECT video_id, list(views ORDER BY trending_date) FROM (
               SELECT * FROM daily_views
               QUALIFY trending_date - min(trending_date) OVER (PARTITION BY video_id) <= 6
           ) GROUP BY ALL HAVING count(*) = 7""",
    )
    clustered = rows_of(curves.run_cluster_view_curves(spark, data_dir))
    assert [row[:6] for row in clustered] == sorted(
        (
            video_id,
            *((count - views[0]) / (views[6] - views[0]) for count in views[1:6]),
        )
        for video_id, views in first_week_views
        if views == sorted(views) and views[6] > views[0]
    )
    points = np.array([row[1:6] for row in clustered])
    labels = np.array([row[6] for row in clustered])
    assert set(labels) <= {0, 1, 2, 3}
    if len(points) >= 100:
        assert len(set(labels)) == 4
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
        inertia = squared_distances[np.arange(len(points)), labels].sum()
        assert inertia <= 0.15 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", ["large", "awkward"])
def test_recommended_tags_are_unused_diverse_and_adopted(spark, folders, data):
    data_dir = folders[data]
    usage = run_reference_query(
        data_dir,
        """SELECT DISTINCT channel_title, tag, max(trending_date) OVER () - trending_date < 60
           FROM tag_pieces WHERE channel_title IS NOT NULL AND trending_date IS NOT NULL""",
    )
    train_tags = defaultdict(set)
    held_out_pairs = set()
    for channel, tag, held_out in usage:
        if held_out:
            held_out_pairs.add((channel, tag))
        else:
            train_tags[channel].add(tag)
    channel_counts = Counter(tag for tags in train_tags.values() for tag in tags)
    popular_tags = sorted(
        (tag for tag in channel_counts if channel_counts[tag] >= 5),
        key=lambda tag: (-channel_counts[tag], tag),
    )

    rows = rows_of(recommendations.run_recommend_channel_tags(spark, data_dir))
    assert all(
        adopted == ((channel, tag) in held_out_pairs)
        for channel, _, tag, adopted in rows
    )
    recommended, baseline = defaultdict(dict), []
    for channel, position, tag, _ in rows:
        recommended[channel][tag] = position
    for channel, used_tags in train_tags.items():
        unused_tags = [tag for tag in popular_tags if tag not in used_tags]
        assert set(recommended[channel]) <= set(unused_tags)
        assert sorted(recommended[channel].values()) == list(
            range(1, len(unused_tags[:5]) + 1)
        )
        baseline += [(channel, tag) for tag in unused_tags[:5]]
    assert len(rows) == len(baseline)
    if len(train_tags) >= 1000:
        assert sum(row[3] for row in rows) >= 0.8 * len(
            held_out_pairs.intersection(baseline)
        )
        assert len({row[2] for row in rows}) >= 2 * len({tag for _, tag in baseline})


def test_recommendations_ignore_held_out_tags(spark, sample_dir):
    snapshots_df = read_snapshots(spark, sample_dir)
    (max_date,) = (
        snapshots_df.dropna(subset=["channel_title", "tags"])
        .agg(F.max("trending_date"))
        .first()
    )
    perturbed_tags = expr(
        f"IF(datediff(DATE '{max_date}', trending_date) < 60, reverse(tags), tags)"
    )
    original, perturbed = (
        rows_of(recommendations.recommend_channel_tags(df))
        for df in (snapshots_df, snapshots_df.withColumn("tags", perturbed_tags))
    )
    assert [row[:3] for row in perturbed] == [
        row[:3] for row in original
    ] and perturbed != original


def test_recovers_synthetic_topics_and_period_shares(spark):
    topic_terms = [
        "goal keeper penalty league",
        "dough oven yeast crust",
        "tempo chord guitar riff",
    ]
    rows = [
        make_snapshot(
            f"{topic_id}-{n}",
            30 * (n < 2 + 3 * topic_id),
            title=f"own{topic_id}x{n}",
            tags=tags,
        )
        for topic_id, tags in enumerate(topic_terms)
        for n in range(10)
    ]
    snapshots_df = create_typed_df(spark, rows)
    assignments_df = topics.assign_video_topics(snapshots_df, topics=3, top_terms=4)
    for video_id, terms in rows_of(assignments_df, "video_id", "top_terms"):
        assert set(terms.split()) == set(topic_terms[int(video_id[0])].split())
    shares = rows_of(
        topics.compute_topic_shares(snapshots_df, assignments_df), "start_date", "share"
    )
    assert shares[3][0] - shares[0][0] == timedelta(days=30)
    assert [share for _, share in shares] == pytest.approx([2 / 15, 5 / 15, 8 / 15] * 2)


def test_recovers_rare_topic_in_large_vocabulary(spark):
    common_texts = [" ".join(f"{prefix}{n}" for n in range(2500)) for prefix in "ab"]
    rows = [
        make_snapshot(f"common{n}", 0, description=common_texts[n % 2])
        for n in range(20)
    ]
    rows += [
        make_snapshot(f"rare{n}", 0, description="zither zydeco") for n in range(3)
    ]
    assignments_df = topics.assign_video_topics(create_typed_df(spark, rows), topics=3)
    assert set(rows_of(assignments_df.where("video_id LIKE 'rare%'"), "top_terms")) == {
        ("zither zydeco",)
    }


def test_title_change_preserves_historical_topic(spark):
    rows = [make_snapshot(f"v{n}", 0, title="dough oven") for n in range(3)]
    rows += [
        make_snapshot(f"v{n}", day, title="chord riff")
        for n in range(3)
        for day in (1, 2, 30)
    ]
    snapshots_df = create_typed_df(spark, rows)
    shares_df = topics.compute_topic_shares(
        snapshots_df, topics.assign_video_topics(snapshots_df, topics=2)
    )
    assert [
        row[1:] for row in rows_of(shares_df, "start_date", "top_terms", "video_days")
    ] == [
        ("chord riff", 6),
        ("dough oven", 3),
        ("chord riff", 3),
    ]


def test_unsupervised_topics_align_with_categories(spark, large_dir):
    category_by_video = {
        video_id: category_id
        for video_id, category_id, *_ in run_reference_query(large_dir, FIRST_ROWS_SQL)
    }
    assignments = rows_of(
        topics.assign_video_topics(read_snapshots(spark, large_dir)),
        "video_id",
        "topic",
    )
    text_versions_sql = (
        "SELECT DISTINCT video_id, coalesce(COLUMNS('^(title|tags|description)$'), '')"
    )
    text_versions = run_reference_query(large_dir, f"{text_versions_sql} FROM dated")
    assert [video_id for video_id, _ in assignments] == sorted(
        video_id for video_id, *_ in text_versions
    )
    counts_by_topic = defaultdict(Counter)
    for video_id, topic in assignments:
        counts_by_topic[topic][category_by_video[video_id]] += 1
    purity = sum(max(counts.values()) for counts in counts_by_topic.values()) / len(
        assignments
    )
    assert len(counts_by_topic) > 30 and purity >= 0.5
    assert max(counts.total() for counts in counts_by_topic.values()) <= 0.2 * len(
        assignments
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "job", [job for job in find_jobs() if job.startswith("models.")]
)
@pytest.mark.parametrize("days", [0, 1, 70])
def test_models_handle_empty_and_small_inputs(spark, tmp_path_factory, job, days):
    text_fields = {"channel_title": "c", "category_id": "1", "tags": "t"}
    rows = [
        make_snapshot(video_id, n, 100 + n, **text_fields)
        for video_id in "axy"
        for n in range(days)
    ]
    rows += [make_snapshot("b", n) for n in range(40, days)]
    data_dir = write_tables(tmp_path_factory.mktemp(f"{job}-{days}-"), rows)
    find_jobs()[job](spark, data_dir).collect()
