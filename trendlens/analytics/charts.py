"""Trending chart analytics: data coverage, rank changes, turnover and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    equal_null,
    expr,
    lag,
    struct,
    when,
)

from trendlens.functions.calendar import PERIOD_DAYS, period_end
from trendlens.functions.ordering import asc, desc
from trendlens.operators.ranking import number_rows, rank_all
from trendlens.plans import steps
from trendlens.sources.tables import read_snapshots
from trendlens.storage.workspace import checkpoint


def period_coverage(snapshots: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Count snapshots and days with data per non-empty period, numbered oldest first."""
    daily_counts = (
        steps.filter_not_null(snapshots, "trending_date")
        .groupBy("trending_date")
        .count()
    )
    periods = (
        steps.with_period(daily_counts, period_days)
        .groupBy("start_date", period_end("start_date", period_days).alias("end_date"))
        .agg(expr("count(*) AS days_with_data"), expr("sum(count) AS snapshots"))
    )
    return number_rows(periods, asc("start_date"))


def daily_chart_moves(snapshots: DataFrame) -> DataFrame:
    """Rank each day's videos by views, with their day-over-day change and best rank to date."""
    ranked = rank_all(
        steps.daily_views(snapshots), ["trending_date"], desc("views") + asc("video_id")
    )
    video_window = steps.video_date_window()
    is_consecutive = (
        datediff("trending_date", lag("trending_date").over(video_window)) == 1
    )
    return ranked.withColumns(
        {
            "previous_position": when(
                is_consecutive, lag("position").over(video_window)
            ),
            "best_position": F.min("position").over(video_window),
        }
    ).selectExpr(
        "trending_date",
        "video_id",
        "views",
        "position",
        "previous_position",
        "previous_position - position AS places_climbed",
        "best_position",
    )


def compute_daily_chart_turnover(snapshots: DataFrame) -> DataFrame:
    """Count new, retained, returning and dropped videos for each chart date.

    Each date is compared with the previous date that has data, so a gap in collection isn't
    mistaken for all videos dropping out.
    """
    last_seen_counts = (
        steps.filter_dated_snapshots(snapshots)
        .selectExpr("video_id", "trending_date")
        .distinct()
        .withColumn("last_seen", lag("trending_date").over(steps.video_date_window()))
        .groupBy("trending_date", "last_seen")
        .count()
    )
    # Retained videos, if there are any, are the group with the latest `last_seen`.
    daily_counts = last_seen_counts.groupBy("trending_date").agg(
        expr("sum(count) AS videos"),
        expr("sum(IF(last_seen IS NULL, count, 0)) AS entered"),
        expr("max(struct(last_seen, count)) AS most_recent"),
    )
    daily_counts = number_rows(daily_counts, asc("trending_date"))
    previous_counts = daily_counts.selectExpr(
        "position + 1 AS position",
        "trending_date AS previous_date",
        "videos AS previous_videos",
    )
    retained_count = expr(
        "IF(most_recent.last_seen = previous_date, most_recent.count, 0)"
    )
    return (
        daily_counts.join(previous_counts, "position", "left")
        .withColumn("stayed", retained_count)
        .selectExpr(
            "trending_date",
            "videos",
            "entered",
            "stayed",
            "videos - entered - stayed AS came_back",
            "coalesce(previous_videos, 0) - stayed AS dropped",
        )
    )


def compute_weekly_cohort_retention(snapshots: DataFrame) -> DataFrame:
    """Compute weekly video retention by first trending week, through the last week with data."""
    activity = checkpoint(
        steps.with_week(steps.filter_dated_snapshots(snapshots))
        .selectExpr("video_id", "start_date")
        .distinct()
        .selectExpr(
            "start_date", "min(start_date) OVER (PARTITION BY video_id) AS cohort_week"
        )
        .groupBy("cohort_week", "start_date")
        .count()
    )
    last_week = activity.agg(F.max("start_date")).scalar()
    week_spine = (
        activity.filter("start_date = cohort_week")
        .withColumn("last_week", last_week)
        .selectExpr(
            "cohort_week",
            "count AS cohort_videos",
            "explode(sequence(0L, datediff(last_week, cohort_week) DIV 7)) AS weeks_later",
        )
    )
    active_counts = activity.selectExpr(
        "cohort_week", "datediff(start_date, cohort_week) DIV 7 AS weeks_later", "count"
    )
    return week_spine.join(
        active_counts, ["cohort_week", "weeks_later"], "left"
    ).selectExpr(
        "cohort_week",
        "weeks_later",
        "cohort_videos",
        "coalesce(count, 0) AS active_videos",
        "coalesce(count, 0) / cohort_videos AS retention",
    )


def roll_up_view_gains(snapshots: DataFrame) -> DataFrame:
    """Roll up view gains by week, category and channel; `depth` is the number of grouping keys.

    Each gain is attributed to the later of its two readings, so unlike the weekly report this
    includes growth across week boundaries.
    """
    keys = ["start_date", "category_id", "channel_title"]
    daily_readings = steps.get_daily_readings(
        steps.filter_not_null(snapshots, "views"),
        desc("views") + asc("category_id", "channel_title"),
    )
    gain = col("views") - lag("views").over(steps.video_date_window())
    video_gains = (
        steps.with_week(
            daily_readings.withColumn("gain", gain).filter("gain IS NOT NULL")
        )
        .groupBy("video_id", *keys)
        .agg(expr("sum(gain) AS gain"))
    )

    # While still partitioned by video, flag each video's first row per group at every rollup level.
    # Distinct counts then become sums, so the subtotals need no further shuffle of video rows.
    video_window = Window.partitionBy("video_id").orderBy(*keys)
    flags = {}
    for depth in range(len(keys) + 1):
        group_key = struct("video_id", *keys[:depth])
        flags[f"videos_{depth}"] = ~equal_null(
            group_key, lag(group_key).over(video_window)
        )
    leaf_totals = (
        video_gains.withColumns(flags)
        .groupBy(*keys)
        .agg(expr("sum(gain) AS gain"), *(count_if(flag).alias(flag) for flag in flags))
    )
    return (
        leaf_totals.rollup(*keys)
        .agg(
            expr(f"{len(keys)} - bit_count(grouping_id()) AS depth"),
            expr("sum(gain) AS views_gained"),
            array(*(F.sum(flag) for flag in flags)).alias("videos"),
        )
        .selectExpr(
            "bigint(depth) AS depth", *keys, "views_gained", "videos[depth] AS videos"
        )
    )


def run_period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data coverage for each 30-day period in the archive."""
    return period_coverage(read_snapshots(spark, data_dir))


def run_daily_chart_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily video rankings and rank changes."""
    return daily_chart_moves(read_snapshots(spark, data_dir))


def run_daily_chart_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily chart entries, re-entries and exits."""
    return compute_daily_chart_turnover(read_snapshots(spark, data_dir))


def run_weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of newly trending videos."""
    return compute_weekly_cohort_retention(read_snapshots(spark, data_dir))


def run_view_gain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate view gains by week, category and channel, with subtotals."""
    return roll_up_view_gains(read_snapshots(spark, data_dir))
