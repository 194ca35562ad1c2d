"""Test that tag recommendations are exact without collecting channel tags to the driver."""

import pytest

from tests.support import rows_of
from trendlens.models import recommendations


@pytest.fixture
def small_results(spark):
    """Fail any stage whose tasks return more than 1 MB in total to the driver."""
    spark_conf = spark.sparkContext._jsc.sc().conf()
    spark_conf.set("spark.driver.maxResultSize", "1m")
    yield
    spark_conf.remove("spark.driver.maxResultSize")


def test_channel_tags_are_not_collected_to_driver(spark, small_results):
    usage_df = spark.range(200_000, numPartitions=2).selectExpr(
        "string(id div 100) AS channel_title",
        "string(id div 100 % 20 + id % 100) AS tag",
        "1L AS count",
    )
    recommendations_df = recommendations.suggest_tags(usage_df, 5, 5)
    position_counts = rows_of(recommendations_df.groupBy("position").count())
    assert position_counts == [(position, 2000) for position in range(1, 6)]


def test_recommends_top_unused_tags_without_broadcast(spark, monkeypatch):
    plans = []

    def capture_plan(func):
        def wrapper(df, *args):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return func(df, *args)

        return wrapper

    for name in ("store", "rank_all"):
        monkeypatch.setattr(
            recommendations, name, capture_plan(getattr(recommendations, name))
        )
    # Channel n uses the n most popular tags (numbered from 10), then adopts the next in the holdout.
    snapshots_df = spark.range(1, 21).selectExpr("id", "explode(array(0, 1)) AS later")
    snapshots_df = snapshots_df.selectExpr(
        "string(id) AS channel_title",
        "date_add(DATE '2024-01-01', 100 * later) AS trending_date",
        "array_join(sequence(10, 9 + id + later), '|') AS tags",
    )
    recommendations_df = recommendations.recommend_channel_tags(snapshots_df)
    assert capture_plan(rows_of)(recommendations_df) == sorted(
        (str(n), position, str(9 + n + position), position == 1)
        for n in range(1, 21)
        for position in range(1, 6)
        if n + position <= 16
    )
    assert [plan for plan in plans if "BroadcastExchange" in plan] == []
