"""Per-tag analytics: usage by video, period and category.

A video repeats the same tag string across daily snapshots, so these jobs aggregate on the full
string first and only then explode it into individual tags.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr, unix_date, zeroifnull

from trendlens.functions.calendar import PERIOD_DAYS, day_bit, day_block, period_end
from trendlens.functions.ordering import asc, desc
from trendlens.operators.counters import compute_counter_growth
from trendlens.operators.joins import join_null_safe
from trendlens.operators.ranking import top_k_per_group
from trendlens.plans import steps
from trendlens.sources.categories import with_category_name
from trendlens.sources.tables import read_categories, read_snapshots


def video_tag_index(snapshots: DataFrame) -> DataFrame:
    """Return the first date, last date and number of distinct days used per video and tag."""
    date_range_aggs = [
        expr("min(first_date) AS first_date"),
        expr("max(last_date) AS last_date"),
    ]
    tag_strings = (
        steps.filter_not_null(snapshots, "video_id", "tags")
        .groupBy("video_id", "tags", day_block("trending_date").alias("block"))
        .agg(
            expr("min(trending_date) AS first_date"),
            expr("max(trending_date) AS last_date"),
            bit_or(day_bit("trending_date")).alias("days"),
        )
    )
    return (
        steps.explode_tags(tag_strings)
        .groupBy("video_id", "tag", "block")
        .agg(*date_range_aggs, expr("bit_or(days) AS days"))
        .groupBy("video_id", "tag")
        .agg(*date_range_aggs, expr("coalesce(sum(bit_count(days)), 0) AS days_used"))
    )


def period_tag_frequency(
    snapshots: DataFrame, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Count mentions (as defined by the tag report), videos and channels per period and tag."""
    tagged = steps.filter_dated_snapshots(snapshots, "tags")
    group_keys = ["start_date", "tag"]
    by_video = (
        steps.get_period_tag_mentions(tagged, period_days=period_days)
        .groupBy(*group_keys, "video_id")
        .agg(expr("count(*) AS mentions"))
        .selectExpr(*group_keys, "mentions", "1 AS videos", "0 AS channels")
    )
    channel_snapshots = steps.with_period(
        steps.filter_not_null(tagged, "channel_title"), period_days
    )
    by_channel = steps.get_distinct_tags(
        channel_snapshots, ["channel_title", "start_date"]
    ).selectExpr(*group_keys, "0 AS mentions", "0 AS videos", "1 AS channels")
    count_aggs = (
        expr(f"sum({name}) AS {name}") for name in ("mentions", "videos", "channels")
    )
    return by_video.union(by_channel).groupBy(*group_keys).agg(*count_aggs)


def rising_tags(
    snapshots: DataFrame, limit: int = 10, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Return the tags with the highest period-over-period growth in video count.

    `growth` uses add-one smoothing so that new tags are comparable with existing ones. A period
    is excluded if the previous one has no tags, since every tag would count as new.
    """
    mentions = steps.get_period_tag_mentions(
        steps.filter_dated_snapshots(snapshots), True, period_days
    )
    tag_window = Window.partitionBy("tag").orderBy(unix_date("start_date"))
    previous_period_window = tag_window.rangeBetween(-period_days, -period_days)
    growth = (
        steps.count_tags(mentions)
        .withColumnRenamed("number_of_videos", "videos")
        .withColumn(
            "previous_videos", zeroifnull(F.max("videos").over(previous_period_window))
        )
        .selectExpr("*", "(videos + 1) / (previous_videos + 1) AS growth")
    )
    # Rank before filtering on growth, so the top tags also identify every period that has tags.
    top_tags = top_k_per_group(
        growth, ["start_date"], desc("growth", "videos") + asc("tag"), limit
    )
    comparable_periods = top_tags.select(
        period_end("start_date", period_days).alias("start_date")
    )
    rising = top_tags.filter("videos > previous_videos")
    return join_null_safe(
        rising, comparable_periods.distinct(), ["start_date"]
    ).selectExpr("start_date", "position", "tag", "videos", "previous_videos", "growth")


def distinctive_tags(
    snapshots: DataFrame, categories: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top tags per category, favoring those frequent in it and rare elsewhere."""
    tagged = steps.filter_not_null(snapshots, "video_id", "category_id", "tags")
    scored = (
        steps.get_distinct_tags(tagged, ["video_id", "category_id"])
        .groupBy("tag", "category_id")
        .agg(expr("count(*) AS videos"))
        .selectExpr("*", "sum(videos) OVER (PARTITION BY tag) AS all_videos")
        .selectExpr("*", "double(videos) * videos / all_videos AS score")
    )
    ranking = top_k_per_group(
        scored, ["category_id"], desc("score", "videos") + asc("tag"), limit
    )
    return with_category_name(ranking, categories).selectExpr(
        "category_id",
        "category_name",
        "position",
        "tag",
        "videos",
        "all_videos",
        "score",
    )


def weekly_top_tags_by_views(snapshots: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top tags per week, ranked by the views their videos gained that week."""
    video_week_keys = ["video_id", "start_date"]
    weekly_snapshots = steps.with_week(steps.filter_dated_snapshots(snapshots, "views"))
    tag_strings = weekly_snapshots.selectExpr(*video_week_keys, "tags").distinct()
    tagged_gains = join_null_safe(
        tag_strings,
        compute_counter_growth(weekly_snapshots, video_week_keys, "views"),
        video_week_keys,
    )
    totals = (
        steps.explode_tags(
            tagged_gains.selectExpr(*video_week_keys, "views_gained", "tags")
        )
        .distinct()
        .groupBy("start_date", "tag")
        .agg(*steps.build_gain_aggregates())
    )
    ranking = top_k_per_group(
        totals, ["start_date"], desc("total_views") + asc("tag"), limit
    )
    return ranking.selectExpr(
        "start_date", "position", "tag", "number_of_videos", "total_views"
    )


def run_video_tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the video-tag index from the archive."""
    return video_tag_index(read_snapshots(spark, data_dir))


def run_period_tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tag frequencies for each 30-day period."""
    return period_tag_frequency(read_snapshots(spark, data_dir))


def run_rising_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 fastest-growing tags of each 30-day period."""
    return rising_tags(read_snapshots(spark, data_dir))


def run_distinctive_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most distinctive tags per category."""
    return distinctive_tags(
        read_snapshots(spark, data_dir), read_categories(spark, data_dir)
    )


def run_weekly_top_tags_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 tags per week by views gained."""
    return weekly_top_tags_by_views(read_snapshots(spark, data_dir))
