"""Time series analytics on per-video counters.

Each analysis first reduces the snapshots to one row per video and day, so window partitions hold
at most one row per calendar day regardless of how many snapshots a video has.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    datediff,
    expr,
    lag,
    lead,
    sort_array,
    when,
)

from trendlens.functions.ordering import asc, desc
from trendlens.operators.intervals import merge_spans
from trendlens.plans import steps
from trendlens.sources.snapshots import COUNTER_COLUMNS
from trendlens.sources.tables import read_snapshots


def daily_counter_gains(snapshots: DataFrame) -> DataFrame:
    """Compute counter deltas since each video's previous trending day and flag decreases."""
    window = steps.video_date_window()
    gains = {
        f"{name}_gain": col(name) - lag(name).over(window) for name in COUNTER_COLUMNS
    }
    return (
        steps.get_daily_readings(snapshots, steps.HIGHEST_READING_ORDER)
        .withColumns({"previous_date": lag("trending_date").over(window), **gains})
        .selectExpr(
            "video_id",
            "trending_date",
            "views",
            "bigint(datediff(trending_date, previous_date)) AS days_since_previous",
            *gains,
            "(least(views_gain, likes_gain, dislikes_gain) < 0) IS TRUE AS counter_fell",
        )
    )


def trending_streaks(snapshots: DataFrame) -> DataFrame:
    """Find each video's streaks of consecutive days, with the preceding gap and views gained."""
    daily_spans = (
        steps.filter_dated_snapshots(snapshots)
        .groupBy("video_id", expr("trending_date AS start_date"))
        .agg(expr("min(views) AS min_views"), expr("max(views) AS max_views"))
        .selectExpr("*", "start_date AS end_date")
    )
    gain = expr("max(max_views) - min(min_views) AS views_gained")
    over_clause = "OVER (PARTITION BY video_id ORDER BY start_date)"
    return merge_spans(daily_spans, ["video_id"], [gain]).selectExpr(
        "video_id",
        f"bigint(row_number() {over_clause}) AS streak",
        "start_date",
        "end_date",
        "datediff(end_date, start_date) + 1L AS streak_days",
        f"datediff(start_date, lag(end_date) {over_clause}) - 1L AS days_away",
        "views_gained",
    )


def fill_missing_days(snapshots: DataFrame) -> DataFrame:
    """Fill gaps in each video's daily views between its first and last reading.

    Missing days get both a forward-filled and a linearly interpolated value.
    """
    window = steps.video_date_window()
    readings = steps.daily_views(snapshots).withColumns(
        {
            "days_to_next": datediff(
                lead("trending_date").over(window), "trending_date"
            ),
            "next_views": lead("views").over(window),
        }
    )
    days = readings.selectExpr(
        "*", "explode(sequence(0, coalesce(days_to_next, 1) - 1)) AS later"
    )
    return days.selectExpr(
        "video_id",
        "date_add(trending_date, later) AS calendar_date",
        "later = 0 AS observed",
        "views AS last_known_views",
        "views + coalesce(double(next_views - views) * later / days_to_next, 0) AS estimated_views",
    )


def _with_gain(daily_readings: DataFrame) -> DataFrame:
    """Add `gain`, the day-over-day change in views; null if the previous day has no reading."""
    window = steps.video_date_window()
    is_consecutive = datediff("trending_date", lag("trending_date").over(window)) == 1
    views_delta = col("views") - lag("views").over(window)
    return daily_readings.withColumn("gain", when(is_consecutive, views_delta))


def detect_view_spikes(
    snapshots: DataFrame,
    factor: float = 5,
    lookback_days: int = 7,
    min_baseline_days: int = 3,
) -> DataFrame:
    """Find days when a video's view gain exceeds `factor` times its trailing median gain."""
    lookback_window = steps.video_date_window().rangeBetween(-lookback_days, -1)
    # Average the two middle gains, which are the same element when the count is odd.
    low = "get(recent, int((size(recent) - 1) / 2))"
    high = "get(recent, int(size(recent) / 2))"
    median = f"(double({low}) + {high}) / 2"
    return (
        _with_gain(steps.daily_views(snapshots))
        .filter("gain IS NOT NULL")
        .withColumn("recent", sort_array(collect_list("gain").over(lookback_window)))
        .selectExpr(
            "video_id",
            "trending_date",
            "gain",
            f"{median} AS baseline",
            "bigint(size(recent)) AS baseline_days",
        )
        .filter(f"baseline_days >= {min_baseline_days}")
        .filter(f"gain > {factor} * baseline AND baseline > 0")
        .selectExpr("*", "gain / baseline AS factor")
    )


def compute_retitle_effect(snapshots: DataFrame, window_days: int = 3) -> DataFrame:
    """Compute the mean daily view gain in the `window_days` before and after each title change."""
    readings = steps.filter_not_null(snapshots, "views", "title")
    daily_gains = _with_gain(
        steps.get_daily_readings(readings, desc("views") + asc("title"))
    )
    window = steps.video_date_window()
    return (
        daily_gains.withColumns(
            {
                "old_title": lag("title").over(window),
                "gain_before": avg("gain").over(window.rangeBetween(-window_days, -1)),
                "gain_after": avg("gain").over(window.rangeBetween(1, window_days)),
            }
        )
        .filter("old_title != title")
        .selectExpr(
            "video_id",
            "trending_date AS change_date",
            "old_title",
            "title AS new_title",
            "gain_before",
            "gain_after",
        )
    )


def run_daily_counter_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the changes in views, likes and dislikes between trending days."""
    return daily_counter_gains(read_snapshots(spark, data_dir))


def run_trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each video's streaks of consecutive trending days."""
    return trending_streaks(read_snapshots(spark, data_dir))


def run_fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series of views for each video."""
    return fill_missing_days(read_snapshots(spark, data_dir))


def run_view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect view spikes, which may indicate viral growth or inflated counts."""
    return detect_view_spikes(read_snapshots(spark, data_dir))


def run_retitle_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare view gains before and after each title change."""
    return compute_retitle_effect(read_snapshots(spark, data_dir))
