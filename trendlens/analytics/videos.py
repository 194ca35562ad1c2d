"""Metrics and rankings for all videos, not just the top entries shown in the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, expr

from trendlens.functions.calendar import day_bit, day_block, week_end
from trendlens.functions.ordering import asc, desc
from trendlens.operators.ranking import first_per_group, rank_all, with_tie_bounds
from trendlens.plans import steps
from trendlens.sources.categories import with_category_name
from trendlens.sources.tables import read_categories, read_snapshots


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the full latest snapshot per video, including videos with no valid date."""
    tiebreakers = asc("title", "description", "channel_title", "category_id", "tags")
    videos = steps.filter_not_null(snapshots, "video_id")
    return first_per_group(
        videos, ["video_id"], steps.LATEST_READING_ORDER + tiebreakers
    )


def peaks_within_channels(snapshots: DataFrame) -> DataFrame:
    """Return peak views per video and channel title, with rank and share within the channel."""
    ranked = rank_all(
        steps.get_peak_snapshots(snapshots),
        ["channel_title"],
        desc("views") + asc("video_id"),
        sums={"channel_views": "views"},
    )
    return ranked.selectExpr(
        "channel_title",
        "video_id",
        "trending_date AS peak_date",
        "views",
        "position",
        "try_divide(views, channel_views) AS channel_share",
    )


def ratio_percentiles(
    snapshots: DataFrame, min_views: int = steps.MIN_VIEWS
) -> DataFrame:
    """Return the best like ratio and its category percentile for videos meeting `min_views`.

    The percentile is the fraction of the category with an equal or lower ratio. Videos with a
    null ratio are kept with a null percentile and don't affect the other percentiles.
    """
    best_rated = steps.get_best_rated_snapshots(snapshots, min_views)
    ranked = rank_all(
        best_rated.selectExpr("*", "int(ratio_likes_dislikes IS NOT NULL) AS rated"),
        ["category_id"],
        asc("ratio_likes_dislikes", "video_id"),
        sums={"rated_videos": "rated"},
    )
    return with_tie_bounds(ranked, ["category_id", "ratio_likes_dislikes"]).selectExpr(
        *best_rated.columns,
        "IF(rated = 1, try_divide(last_position, rated_videos), NULL) AS percentile"
    )


def compute_weekly_view_gain(snapshots: DataFrame) -> DataFrame:
    """Compute views gained per video, category and week, with snapshot count and min/max views."""
    gains = steps.compute_weekly_gains(snapshots).withColumn(
        "end_date", week_end("start_date")
    )
    return gains.selectExpr(
        "video_id",
        "category_id",
        "start_date",
        "end_date",
        "readings AS snapshots",
        "min_views",
        "max_views",
        "views_gained",
    )


def days_ranking(snapshots: DataFrame) -> DataFrame:
    """Rank all videos by snapshot count. Tied videos get the same `shared_rank`."""
    video_stats = (
        steps.filter_not_null(snapshots, "video_id")
        .groupBy("video_id", day_block("trending_date"))
        .agg(
            expr("count(*) AS snapshots"),
            bit_or(day_bit("trending_date")).alias("days"),
            expr("min(trending_date) AS first_date"),
            expr("max(trending_date) AS last_date"),
        )
        .groupBy("video_id")
        .agg(
            expr("sum(snapshots) AS snapshots"),
            expr("coalesce(sum(bit_count(days)), 0) AS distinct_days"),
            expr("min(first_date) AS first_date"),
            expr("max(last_date) AS last_date"),
        )
    )
    ranked = rank_all(video_stats, [], desc("snapshots") + asc("video_id"))
    return with_tie_bounds(ranked, ["snapshots"]).selectExpr(
        "video_id",
        "position",
        "first_position AS shared_rank",
        "snapshots",
        "distinct_days",
        "first_date",
        "last_date",
    )


def run_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each video in the archive, with its category name."""
    latest = latest_snapshots(read_snapshots(spark, data_dir))
    return with_category_name(latest, read_categories(spark, data_dir))


def run_peaks_within_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's peak views, with its rank and share within its channel."""
    return peaks_within_channels(read_snapshots(spark, data_dir))


def run_ratio_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best like ratio and category percentile for videos meeting the view threshold."""
    return ratio_percentiles(read_snapshots(spark, data_dir))


def run_weekly_view_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views gained per video, category and week."""
    return compute_weekly_view_gain(read_snapshots(spark, data_dir))


def run_days_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all videos by how often they trended."""
    return days_ranking(read_snapshots(spark, data_dir))
