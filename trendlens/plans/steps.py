"""Report transformations, shared with the analytics and streaming jobs.

Every step is lazy and takes typed snapshots or the output of another step. Each starts with an
aggregation or a per-group limit, which Spark applies map-side, so skew from a hot video, channel
or category is reduced before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    collect_set,
    explode,
    expr,
    unix_date,
)

from trendlens.functions.calendar import PERIOD_DAYS, period_start, week_start
from trendlens.functions.ordering import Order, asc, desc
from trendlens.functions.ratings import like_ratio
from trendlens.functions.tags import split_tags, strip_quotes
from trendlens.operators.counters import compute_counter_growth
from trendlens.operators.ranking import (
    first_per_group,
    number_rows,
    top_k,
    top_k_per_group,
)

# Exclusive view threshold for a snapshot to count as widely viewed.
MIN_VIEWS = 100_000

# Every sort order ends in a tie-breaker, so results do not depend on input order.
HIGHEST_READING_ORDER = desc("views", "likes", "dislikes")
LATEST_READING_ORDER = desc("trending_date") + HIGHEST_READING_ORDER
PEAK_READING_ORDER = desc("views", "trending_date")
BEST_RATED_READING_ORDER = desc("ratio_likes_dislikes", "views") + asc(
    "category_id", "video_title"
)
BEST_RATED_VIDEO_ORDER = desc("ratio_likes_dislikes") + asc("video_id")
CATEGORY_VIEWS_ORDER = desc("total_views") + asc("category_id")
CHANNEL_VIEWS_ORDER = desc("total_views") + asc("channel_title")
TAG_USAGE_ORDER = desc("number_of_videos") + asc("tag")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`, using a filter that is pushed down to the scan."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def filter_dated_snapshots(snapshots: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep snapshots where `video_id`, `trending_date` and all `extra_columns` are non-null."""
    return filter_not_null(snapshots, "video_id", "trending_date", *extra_columns)


def with_week(df: DataFrame) -> DataFrame:
    """Add `start_date`, the Monday of the trending date's week."""
    return df.withColumn("start_date", week_start("trending_date"))


def with_period(df: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Add `start_date`, the first day of the trending date's period."""
    return df.withColumn("start_date", period_start("trending_date", period_days))


def daily_views(snapshots: DataFrame) -> DataFrame:
    """Return the maximum views per video and day, bounding each video to one row per date."""
    readings = filter_dated_snapshots(snapshots, "views")
    return readings.groupBy("video_id", "trending_date").agg(
        expr("max(views) AS views")
    )


def get_daily_readings(snapshots: DataFrame, order: Order) -> DataFrame:
    """Return the first reading per video and day by `order`, keeping the key and sort columns."""
    keys = ["video_id", "trending_date"]
    readings = filter_dated_snapshots(snapshots).selectExpr(
        *keys, *(sort_key.column for sort_key in order)
    )
    return first_per_group(readings, keys, order)


def video_date_window() -> WindowSpec:
    """Return a per-video window ordered by date, for tables with one row per video and day.

    Range frames over this window are measured in calendar days.
    """
    return Window.partitionBy("video_id").orderBy(unix_date("trending_date"))


def count_trending_days(snapshots: DataFrame) -> DataFrame:
    """Count each video's snapshots as `num_trending_days`, regardless of their dates."""
    grouped = filter_not_null(snapshots, "video_id").groupBy("video_id")
    return grouped.agg(expr("count(*) AS num_trending_days"))


def get_longest_trending_videos(snapshots: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top videos by trending days: position, video_id and num_trending_days."""
    return top_k(
        count_trending_days(snapshots),
        desc("num_trending_days") + asc("video_id"),
        limit,
    )


def compute_weekly_gains(snapshots: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute views gained per video, category and week, for groups with at least two snapshots."""
    keys = [*by, "video_id", "category_id", "start_date"]
    return compute_counter_growth(
        with_week(filter_dated_snapshots(snapshots)), keys, "views"
    )


def build_gain_aggregates() -> list[Column]:
    """Build the video count and total views aggregate expressions for weekly gains."""
    return [
        expr("count(*) AS number_of_videos"),
        expr("sum(views_gained) AS total_views"),
    ]


def compute_weekly_category_totals(
    gains: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the video count and total views gained per week and category."""
    return gains.groupBy(*by, "start_date", "category_id").agg(*build_gain_aggregates())


def get_weekly_top_categories(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the totals of each week's top category by views gained."""
    return first_per_group(totals, [*by, "start_date"], CATEGORY_VIEWS_ORDER)


def rank_weeks_by_recency(weekly_df: DataFrame) -> DataFrame:
    """Add `position` to a table with one row per week, most recent week first."""
    return number_rows(weekly_df, desc("start_date"))


def explode_tags(df: DataFrame) -> DataFrame:
    """Explode `tags` into one row per `tag` and drop the original column. Duplicates are kept."""
    return df.withColumn("tag", explode(split_tags("tags"))).drop("tags")


def get_distinct_tags(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `keys` and `tag`.

    A video's tag string repeats across days, so rows are deduplicated before it is exploded.
    """
    return explode_tags(df.selectExpr(*keys, "tags").distinct()).distinct()


def video_tags(snapshots: DataFrame) -> DataFrame:
    """Return the distinct (video_id, tag) pairs across all snapshots."""
    return get_distinct_tags(
        filter_not_null(snapshots, "video_id", "tags"), ["video_id"]
    )


def get_period_tag_texts(
    snapshots: DataFrame, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Return the distinct tag strings per video and period, with quotes stripped."""
    tagged = with_period(
        filter_not_null(snapshots, "trending_date", "tags"), period_days
    )
    return tagged.select(
        "video_id", "start_date", strip_quotes("tags").alias("tags")
    ).distinct()


def get_period_tag_mentions(
    snapshots: DataFrame, count_once: bool = False, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Return one (video_id, start_date, tag) row per tag mention.

    A tag that is repeated in a list or retained in an edited list counts again. With `count_once`,
    tags are deduplicated per video and period.
    """
    if not count_once:
        return explode_tags(get_period_tag_texts(snapshots, period_days))
    # Merge each video's few tag strings per period first, to avoid shuffling exploded tags.
    # Rows with a null video_id are unrelated, so group them by tag string to keep them separate.
    tagged = with_period(
        filter_not_null(snapshots, "trending_date", "tags"), period_days
    )
    grouped = tagged.groupBy(
        "video_id", "start_date", expr("IF(video_id IS NULL, tags, NULL)")
    )
    merged = grouped.agg(array_join(collect_set("tags"), "|").alias("tags"))
    tag = explode(array_distinct(split_tags("tags"))).alias("tag")
    return merged.select("video_id", "start_date", tag)


def count_tags(mentions: DataFrame) -> DataFrame:
    """Count mentions with a non-null video_id per period and tag, as `number_of_videos`."""
    return mentions.groupBy("start_date", "tag").agg(
        expr("count(video_id) AS number_of_videos")
    )


def most_used_tags(counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top tags per period, with their counts and position."""
    return top_k_per_group(counts, ["start_date"], TAG_USAGE_ORDER, limit)


def get_peak_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the peak view count and its date per video and channel title."""
    readings = snapshots.selectExpr(
        "channel_title", "video_id", "trending_date", "views"
    )
    return first_per_group(readings, ["video_id", "channel_title"], PEAK_READING_ORDER)


def compute_channel_totals(peaks: DataFrame) -> DataFrame:
    """Compute each channel's total peak views and its first and last peak dates."""
    return peaks.groupBy("channel_title").agg(
        expr("min(trending_date) AS start_date"),
        expr("max(trending_date) AS end_date"),
        expr("sum(views) AS total_views"),
    )


def filter_by_min_views(snapshots: DataFrame, min_views: int = MIN_VIEWS) -> DataFrame:
    """Keep snapshots with more than `min_views` views."""
    return snapshots.filter(f"views > {min_views}")


def compute_like_ratios(snapshots: DataFrame, min_views: int = MIN_VIEWS) -> DataFrame:
    """Compute the like/dislike ratio for snapshots with more than `min_views` views."""
    ratio = like_ratio("likes", "dislikes")
    rated = filter_by_min_views(snapshots, min_views).withColumn(
        "ratio_likes_dislikes", ratio
    )
    return rated.selectExpr(
        "video_id",
        "category_id",
        "title AS video_title",
        "views",
        "ratio_likes_dislikes",
    )


def get_best_rated_snapshots(
    snapshots: DataFrame, min_views: int = MIN_VIEWS
) -> DataFrame:
    """Return each video's best-rated snapshot above `min_views`, across all categories."""
    return first_per_group(
        compute_like_ratios(snapshots, min_views),
        ["video_id"],
        BEST_RATED_READING_ORDER,
    )


def get_best_rated_per_category(best_rated: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top videos per category by like/dislike ratio, with their position."""
    return top_k_per_group(best_rated, ["category_id"], BEST_RATED_VIDEO_ORDER, limit)
