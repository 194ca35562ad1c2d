"""Test that each model recovers a known pattern from small synthetic data with missing values."""

import math
import random

import pytest

from tests.support import rows_of
from tests.tables import create_df, make_snapshot, create_typed_df
from trendlens.models.category import predict_video_category
from trendlens.models.curves import cluster_view_curves
from trendlens.models.forecast import forecast_next_day_views
from trendlens.models.longevity import predict_long_trending
from trendlens.models.recommendations import recommend_channel_tags

EDGE_CASE_ROWS = [
    make_snapshot(None, 0, 5),
    make_snapshot("undated", None),
    make_snapshot("blank", 1, "n/a", tags=""),
]


def test_predicts_category_from_keywords(spark):
    keywords = {"1": "chord guitar", "2": "oven crust"}
    rows = [
        make_snapshot(
            f"{label}-{n}",
            4 * n,
            title=f"Part {n}",
            tags=keywords[label],
            category_id=label,
        )
        for label in keywords
        for n in range(12)
    ]
    rows += [
        make_snapshot("stray", 0, title="GUITAR!", category_id="99"),
        make_snapshot("mute", 44),
    ]
    predictions = predict_video_category(
        create_typed_df(spark, rows + EDGE_CASE_ROWS),
        create_df(spark, "id", zip(keywords)),
    ).collect()
    held_out = [row for row in predictions if row.reason == "held_out"]
    assert len(held_out) == 16
    assert all(row.predicted_category_id == row.category_id for row in held_out)
    unlisted = {
        row.video_id: row.predicted_category_id
        for row in predictions
        if row not in held_out
    }
    assert unlisted.keys() == {"stray", "mute", "blank"}
    assert unlisted["stray"] == "1" and None not in unlisted.values()


def test_forecasts_decaying_growth(spark):
    rng, rows = random.Random(8), []
    for video_index in range(60):
        views = 100_000.0
        growth_rate = rng.uniform(0.1, 0.6)
        for age in range(8):
            rows += [
                make_snapshot(str(video_index), video_index + age, int(views))
            ] * rng.choice([1, 2])
            views = views * math.exp(growth_rate)
            growth_rate = 0.7 * growth_rate
    forecasts_df = forecast_next_day_views(
        create_typed_df(spark, rows + EDGE_CASE_ROWS)
    )
    labeled_rows = rows_of(
        forecasts_df.filter("views > 100000 AND next_views IS NOT NULL")
    )
    assert len(labeled_rows) > 100
    assert [row[4] for row in labeled_rows] == pytest.approx(
        [row[3] for row in labeled_rows], rel=0.01
    )


def test_predicts_longevity_from_likes(spark):
    rows = [make_snapshot("mute", 70)]
    for n in range(100):
        has_high_likes = n % 2 == 0
        rows.append(
            make_snapshot(
                str(n), n, 1000 + n, likes=200 if has_high_likes else 10, dislikes=n % 3
            )
        )
        rows.append(make_snapshot(str(n), n + (8 if has_high_likes else 2), 5000))
    predictions = predict_long_trending(
        create_typed_df(spark, rows + EDGE_CASE_ROWS)
    ).collect()
    assert len(predictions) == 31
    assert all(
        (row.probability > 0.5) == row.lasted
        for row in predictions
        if row.video_id != "mute"
    )


def test_assigns_one_cluster_per_curve_shape(spark):
    rng = random.Random(9)
    exponents = {"fading": 0.2, "early": 0.5, "steady": 1.0, "late": 3.0}
    rows = [
        make_snapshot(
            f"{shape}-{n}",
            n + age,
            int(10_000 * (age / 6) ** exponent) + rng.randrange(20),
        )
        for shape, exponent in exponents.items()
        for n in range(30)
        for age in range(7)
    ]
    rows += [make_snapshot("flat", age, 5) for age in range(7)]
    clustered_df = cluster_view_curves(create_typed_df(spark, rows + EDGE_CASE_ROWS))
    pairs = set(rows_of(clustered_df, "substring_index(video_id, '-', 1)", "cluster"))
    assert sorted(shape for shape, _ in pairs) == sorted(exponents)
    assert sorted(cluster for _, cluster in pairs) == [0, 1, 2, 3]


def test_ranks_tags_from_similar_channels_above_popular_tags(spark):
    tags_by_group = {
        "baker": ["dough", "oven", "yeast"],
        "player": ["goal", "league", "penalty"],
    }
    rows = [
        make_snapshot(
            "v", 0, channel_title=f"{group}{n}", tags="|".join(tags_by_group[group])
        )
        for group, num_channels in {"baker": 6, "player": 20}.items()
        for n in range(num_channels)
    ]
    rows += [
        make_snapshot("v", 0, channel_title="novice", tags="dough|oven"),
        make_snapshot("v", 100, channel_title="novice", tags="yeast"),
        make_snapshot(None, 0, channel_title="loner", tags="unheard of"),
    ]
    recommendations_df = recommend_channel_tags(
        create_typed_df(spark, rows + EDGE_CASE_ROWS), limit=2
    )
    assert rows_of(
        recommendations_df.filter("channel_title IN ('novice', 'loner')")
    ) == [
        ("loner", 1, "goal", False),
        ("loner", 2, "league", False),
        ("novice", 1, "yeast", True),
        ("novice", 2, "goal", False),
    ]
