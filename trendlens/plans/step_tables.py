"""Standalone jobs that compute the reports' intermediate tables from a data directory.

Use them to trace an unexpected report value back to its source rows. They are built from the same
transformation steps as the reports.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, expr, struct

from trendlens.functions.calendar import period_end, week_end
from trendlens.functions.parsing import parse_counter, parse_date
from trendlens.functions.tags import split_tags, strip_quotes
from trendlens.operators.nesting import ValueList, nest
from trendlens.operators.ranking import first_per_group
from trendlens.plans import catalog, reports, steps
from trendlens.plans.jobs import read_archive_inputs
from trendlens.plans.publishing import Layout, apply_layout
from trendlens.sources.categories import with_category_name
from trendlens.sources.snapshots import COUNTER_COLUMNS
from trendlens.sources.tables import read_categories, read_snapshots, read_table
from trendlens.storage.json_lines import export_json_lines
from trendlens.storage.workspace import generate_unique_path

# Raw field parsing


def _read_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trending_snapshots")


def run_date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw date string with its snapshot count and parsed date."""
    grouped_by_date = _read_raw_snapshots(spark, data_dir).groupBy(
        expr("trending_date AS written")
    )
    return grouped_by_date.agg(expr("count(*) AS snapshots")).withColumn(
        "day", parse_date("written")
    )


def run_counter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's raw counter strings alongside their parsed values."""
    parsed_counters = {
        f"{column}_read": parse_counter(column) for column in COUNTER_COLUMNS
    }
    return (
        _read_raw_snapshots(spark, data_dir)
        .select("video_id", *COUNTER_COLUMNS)
        .withColumns(parsed_counters)
    )


def run_unquoted_tag_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw tag string with the unquoted form used for comparison."""
    raw_tags_df = _read_raw_snapshots(spark, data_dir).select("tags").distinct()
    return raw_tags_df.withColumn("unquoted", strip_quotes("tags"))


def run_split_tag_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw tag string with its parsed array of tags."""
    return (
        _read_raw_snapshots(spark, data_dir)
        .select("tags")
        .distinct()
        .withColumn("pieces", split_tags("tags"))
    )


def run_typed_json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all typed snapshots as JSON Lines and read them back."""
    output_path = output_dir or generate_unique_path(spark, "typed-json")
    # Sorting improves compression: a video's snapshots differ in little more than their counters.
    snapshots_df = read_snapshots(spark, data_dir).sortWithinPartitions(
        "video_id", "trending_date"
    )
    return export_json_lines(snapshots_df, output_path)


# Snapshot dimensions: weeks, periods, names and categories


def _count_snapshots_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    dated_df = steps.filter_not_null(read_snapshots(spark, data_dir), "trending_date")
    return dated_df.groupBy("trending_date").agg(expr("count(*) AS snapshots"))


def run_days_in_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily snapshot counts with the week's start (Monday) and end (Sunday) dates."""
    return steps.with_week(_count_snapshots_by_day(spark, data_dir)).withColumn(
        "end_date", week_end("start_date")
    )


def run_days_in_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily snapshot counts with the 30-day period's start and end dates."""
    daily_counts_df = steps.with_period(_count_snapshots_by_day(spark, data_dir))
    return daily_counts_df.withColumn("end_date", period_end("start_date"))


def run_video_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct title and channel name combinations for each video."""
    name_exprs = ["title AS video_title", "channel_title AS channel_name"]
    return (
        _read_raw_snapshots(spark, data_dir)
        .selectExpr("video_id", *name_exprs)
        .distinct()
    )


def run_listed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened category lookup table with each category's snapshot count."""
    snapshot_counts_df = (
        _read_raw_snapshots(spark, data_dir).groupBy(expr("category_id AS id")).count()
    )
    categories_df = read_categories(spark, data_dir).join(
        snapshot_counts_df, "id", "left"
    )
    return categories_df.selectExpr(
        "id", "title", "assignable", "coalesce(count, 0) AS snapshots"
    )


def _read_video_categories(
    spark: SparkSession, data_dir: str, join_type: str
) -> DataFrame:
    video_categories_df = (
        _read_raw_snapshots(spark, data_dir)
        .select("video_id", "category_id")
        .distinct()
    )
    return with_category_name(
        video_categories_df, read_categories(spark, data_dir), join_type
    )


def run_video_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's categories, with a null name if unmatched, as in the weekly report."""
    return _read_video_categories(spark, data_dir, "left")


def run_listed_video_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's categories, dropping unmatched ones, as in the ratio report."""
    return _read_video_categories(spark, data_dir, "inner")


# Longest-trending videos and their channels


def run_trending_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of trending days per video."""
    return steps.count_trending_days(read_snapshots(spark, data_dir))


def run_top_video_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trending day counts of the top 10 videos, which the report itself omits."""
    return steps.get_longest_trending_videos(read_snapshots(spark, data_dir))


def run_top_video_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots of the 10 longest-trending videos, with all columns."""
    return reports.get_longest_trending_snapshots(read_snapshots(spark, data_dir))


def run_trending_day_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot as the struct used in a video's history."""
    snapshots_df = read_snapshots(spark, data_dir).withColumnRenamed(
        "trending_date", "date"
    )
    return snapshots_df.select(
        "video_id", struct(*reports.TRENDING_DAY_FIELDS).alias("trending_day")
    )


def run_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's latest snapshot, which supplies its title, description and counters."""
    snapshots_df = read_snapshots(spark, data_dir).drop(
        "channel_title", "category_id", "tags"
    )
    return first_per_group(
        steps.filter_not_null(snapshots_df, "video_id"),
        ["video_id"],
        reports.LATEST_METADATA_ORDER,
    )


def run_trending_day_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each video's daily peak snapshots into an array bounded by the number of days."""
    daily_df = steps.get_daily_readings(
        read_snapshots(spark, data_dir), steps.HIGHEST_READING_ORDER
    )
    daily_df = daily_df.withColumnRenamed("trending_date", "date")
    return nest(daily_df, ["video_id"], reports.TRENDING_DAYS)


def run_latest_with_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each video's latest snapshot to its daily history, dropping videos with no dates."""
    latest_df = run_latest_readings(spark, data_dir)
    return latest_df.join(run_trending_day_lists(spark, data_dir), "video_id")


def run_view_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's dates and views as parallel arrays for plotting."""
    return run_trending_day_lists(spark, data_dir).selectExpr(
        "video_id", "trending_days.date AS dates", "trending_days.views AS views"
    )


def run_view_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each video's consecutive daily view counts to reveal plateaus and decreases."""
    return (
        run_view_series(spark, data_dir)
        .withColumn("next_views", expr("slice(views, 2, size(views))"))
        .select("video_id", arrays_zip("views", "next_views").alias("steps"))
    )


def run_channel_day_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that sum to each top channel's total trending days."""
    return reports.channel_day_entries(read_snapshots(spark, data_dir))


# Weekly categories


def run_weekly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots used by the weekly report, each with its week start date."""
    snapshots_df = steps.with_week(
        steps.filter_dated_snapshots(read_snapshots(spark, data_dir))
    )
    return snapshots_df.selectExpr(
        "video_id", "category_id", "start_date", "trending_date", "views"
    )


def run_weekly_view_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the daily maximum views into an ascending array per video and week."""
    daily_views_df = steps.with_week(steps.daily_views(read_snapshots(spark, data_dir)))
    return nest(
        daily_views_df, ["video_id", "start_date"], ValueList("daily_views", "views")
    )


def run_weekly_view_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range (max minus min) of daily views per video and week.

    Unlike the weekly gain, this ignores categories and uses only each day's maximum views.
    """
    return run_weekly_view_lists(spark, data_dir).selectExpr(
        "video_id",
        "start_date",
        "array_max(daily_views) - array_min(daily_views) AS view_range",
    )


def run_weekly_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views gained per video, category and week."""
    return steps.compute_weekly_gains(read_snapshots(spark, data_dir))


def run_counted_video_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible videos per category and week: those with at least two snapshots."""
    return run_weekly_gains(spark, data_dir).drop(
        "min_views", "max_views", "views_gained"
    )


def run_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals per category and week."""
    return steps.compute_weekly_category_totals(run_weekly_gains(spark, data_dir))


def run_weekly_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals for each week's top category."""
    return steps.get_weekly_top_categories(run_weekly_totals(spark, data_dir))


def run_weeks_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top categories, ranking the latest week first as in the report."""
    return steps.rank_weeks_by_recency(run_weekly_winners(spark, data_dir))


# Tags


def run_period_tag_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tag strings per video and period."""
    return steps.get_period_tag_texts(read_snapshots(spark, data_dir))


def run_tag_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tag occurrence counted by the tag report."""
    return steps.get_period_tag_mentions(read_snapshots(spark, data_dir))


def run_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count per tag and period."""
    return steps.count_tags(run_tag_mentions(spark, data_dir))


def run_top_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts for each period's top 10 tags, without their video arrays."""
    return steps.most_used_tags(run_tag_counts(spark, data_dir))


# Channels by views


def run_peak_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot with the most views per video and channel title."""
    return steps.get_peak_snapshots(read_snapshots(spark, data_dir))


def run_channel_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of peak video views per channel."""
    return steps.compute_channel_totals(run_peak_snapshots(spark, data_dir)).drop(
        "start_date", "end_date"
    )


def run_channel_peak_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest peak snapshot dates per channel."""
    return steps.compute_channel_totals(run_peak_snapshots(spark, data_dir)).drop(
        "total_views"
    )


# Like/dislike ratios


def run_rated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots eligible for the ratio report, with their like/dislike ratios."""
    return steps.compute_like_ratios(read_snapshots(spark, data_dir))


def run_widely_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots eligible for the ratio report (over 100,000 views), with all columns."""
    return steps.filter_by_min_views(read_snapshots(spark, data_dir))


def run_best_rated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's eligible snapshot with the highest like/dislike ratio."""
    return steps.get_best_rated_snapshots(read_snapshots(spark, data_dir))


def run_best_rated_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 videos per category ID, including unmatched IDs that the report drops."""
    return steps.get_best_rated_per_category(run_best_rated_snapshots(spark, data_dir))


def run_ratio_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio report as a single row in the document layout."""
    return apply_layout(
        catalog.CATEGORY_BEST_RATIO,
        read_archive_inputs(spark, data_dir),
        Layout.DOCUMENT,
    )
