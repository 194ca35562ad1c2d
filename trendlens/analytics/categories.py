"""Category analytics: comparisons across categories, and video and channel metrics within each."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    lead,
    least,
    lit,
    row_number,
    try_divide,
    unix_date,
)

from trendlens.functions.ordering import asc, desc, sort_columns
from trendlens.functions.ratings import wilson_lower_bound
from trendlens.operators.ranking import first_per_group, rank_all, top_k_per_group
from trendlens.plans import steps
from trendlens.sources.categories import with_category_name
from trendlens.sources.tables import read_categories, read_snapshots
from trendlens.storage.workspace import checkpoint


def weekly_category_ranking(snapshots: DataFrame, categories: DataFrame) -> DataFrame:
    """Rank categories by weekly views gained, with their view share and previous week's rank."""
    # Aggregate first so the windows process one row per week and category, not one per video.
    totals = steps.compute_weekly_category_totals(steps.compute_weekly_gains(snapshots))
    week_window = Window.partitionBy("start_date")
    rank_window = week_window.orderBy(*sort_columns(steps.CATEGORY_VIEWS_ORDER))
    category_window = Window.partitionBy("category_id").orderBy(unix_date("start_date"))
    ranked = totals.withColumns(
        {
            "position": row_number().over(rank_window).cast("long"),
            "share": try_divide("total_views", F.sum("total_views").over(week_window)),
        }
    ).withColumn(
        "previous_position",
        F.max("position").over(category_window.rangeBetween(-7, -7)),
    )
    return with_category_name(ranked, categories).selectExpr(
        "start_date",
        "category_id",
        "category_name",
        "number_of_videos",
        "total_views",
        "position",
        "share",
        "previous_position",
    )


def rolling_category_reach(snapshots: DataFrame, window_days: int = 7) -> DataFrame:
    """Count exact distinct videos and channels per category over the trailing `window_days`.

    To avoid exploding each row into every window that contains it, an appearance of a video or
    channel is counted only until its next appearance. This makes the distinct counts additive.
    """
    appearances = (
        steps.filter_dated_snapshots(snapshots, "category_id")
        .unpivot(
            ["category_id", "trending_date"],
            ["video_id", "channel_title"],
            "kind",
            "member",
        )
        .filter("member IS NOT NULL")
        .selectExpr(
            "member", "kind = 'video_id' AS is_video", "category_id", "trending_date"
        )
        .distinct()
    )
    member_window = Window.partitionBy("member", "is_video", "category_id").orderBy(
        "trending_date"
    )
    days_to_next = datediff(lead("trending_date").over(member_window), "trending_date")
    counts = checkpoint(
        appearances.withColumn("answers_for", least(days_to_next, lit(window_days)))
        .groupBy("category_id", "trending_date", "is_video", "answers_for")
        .count()
    )
    max_date = counts.agg(F.max("trending_date")).scalar()
    return (
        counts.selectExpr("*", f"explode(sequence(0, {window_days - 1})) AS later")
        .withColumn("end_date", expr("date_add(trending_date, later)"))
        .filter(col("end_date") <= max_date)
        .groupBy("category_id", "end_date")
        .agg(
            expr("sum(IF(is_video AND later < answers_for, count, 0)) AS videos"),
            expr("sum(IF(NOT is_video AND later < answers_for, count, 0)) AS channels"),
            expr("sum(IF(is_video, count, 0)) AS video_days"),
        )
    )


def compute_channel_concentration(snapshots: DataFrame) -> DataFrame:
    """Measure how concentrated each category's peak views are across channels.

    Returns the top 10 channels' share, the Herfindahl-Hirschman index and the Gini coefficient.
    """
    channel_views = (
        steps.filter_not_null(snapshots, "category_id", "channel_title", "video_id")
        .groupBy("video_id", "channel_title", "category_id")
        .agg(expr("max(views) AS views"))
        .filter("views > 0")
        .groupBy("category_id", "channel_title")
        .agg(expr("sum(views) AS views"))
    )
    rank_order = desc("views") + asc("channel_title")
    return (
        rank_all(
            channel_views, ["category_id"], rank_order, sums={"all_views": "views"}
        )
        .groupBy("category_id")
        .agg(
            expr("count(*) AS channels"),
            expr("sum(views) AS total_views"),
            expr(
                "sum(views) FILTER (WHERE position <= 10) / sum(views) AS top_ten_share"
            ),
            expr("sum(pow(views / all_views, 2)) AS hhi"),
            # Sum as decimals because the terms nearly cancel and can overflow 64 bits.
            expr(
                """double(sum(CAST(views AS DECIMAL(19)) * (group_size - 2 * position + 1)))
                   / count(*) / sum(views) AS gini"""
            ),
        )
    )


def best_approval(
    snapshots: DataFrame,
    categories: DataFrame,
    limit: int = 10,
    min_views: int = steps.MIN_VIEWS,
) -> DataFrame:
    """Return the top videos per known category by the Wilson lower bound of their latest votes."""
    eligible = (
        steps.filter_by_min_views(steps.filter_dated_snapshots(snapshots), min_views)
        .filter("likes > 0 AND dislikes >= 0")
        .selectExpr(
            "video_id", "trending_date", "category_id", "views", "likes", "dislikes"
        )
    )
    latest = first_per_group(
        eligible, ["video_id"], steps.LATEST_READING_ORDER + asc("category_id")
    )
    scored = latest.withColumn("approval", wilson_lower_bound("likes", "dislikes"))
    ranked = top_k_per_group(
        scored, ["category_id"], desc("approval") + asc("video_id"), limit
    )
    return with_category_name(ranked, categories, "inner").selectExpr(
        "category_id",
        "category_name",
        "position",
        "video_id",
        "likes",
        "dislikes",
        "approval",
    )


def run_weekly_category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full category ranking for each week."""
    return weekly_category_ranking(
        read_snapshots(spark, data_dir), read_categories(spark, data_dir)
    )


def run_rolling_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct videos and channels per category over a rolling 7-day window."""
    return rolling_category_reach(read_snapshots(spark, data_dir))


def run_channel_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel concentration metrics for each category's views."""
    return compute_channel_concentration(read_snapshots(spark, data_dir))


def run_best_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 videos per category by approval score."""
    return best_approval(
        read_snapshots(spark, data_dir), read_categories(spark, data_dir)
    )
