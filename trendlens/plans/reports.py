"""Transformations that compute the six reports as ranked rows from typed snapshots.

Each report ranks on scalar aggregates first, then collects arrays only for the top-ranked keys.
Those arrays are still unbounded; `page_size` splits each one across multiple rows, as described
in `trendlens.operators.nesting.nest`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, get, lit

from trendlens.functions.calendar import PERIOD_DAYS, period_end, week_end
from trendlens.functions.ordering import asc, desc, build_sort_struct
from trendlens.operators.joins import join_top_ranked
from trendlens.operators.nesting import RecordList, ValueList, nest, select_with_page
from trendlens.operators.ranking import top_k
from trendlens.plans import steps
from trendlens.sources.categories import with_category_name
from trendlens.sources.snapshots import COUNTER_COLUMNS

TRENDING_DAY_FIELDS = ("date", "likes", "dislikes", "views")
TRENDING_DAYS = RecordList(
    "trending_days", TRENDING_DAY_FIELDS, asc(*TRENDING_DAY_FIELDS)
)
LATEST_METADATA_ORDER = steps.LATEST_READING_ORDER + asc("title", "description")

_VIDEO_IDS = ValueList("video_ids", "video_id")
_VIDEOS_VIEWS = RecordList("videos_views", ("video_id", "views"), asc("video_id"))
_VIDEOS_DAYS = RecordList(
    "videos_days",
    ("video_id", "video_title", "trending_days"),
    desc("trending_days") + asc("video_id", "video_title"),
)
_CHANNEL_DAYS_ORDER = desc("total_trending_days") + asc("channel_title")


def get_longest_trending_snapshots(
    snapshots_df: DataFrame, limit: int = 10
) -> DataFrame:
    """Return all snapshots of the longest-trending videos, with position and num_trending_days.

    The top `limit` videos are ranked from IDs alone and eagerly collected to the driver. Using a
    filter instead of a join enables predicate pushdown, so the scan can skip the large text
    columns of all other videos.
    """
    top_rows = sorted(steps.get_longest_trending_videos(snapshots_df, limit).collect())
    video_ids = [row.video_id for row in top_rows]
    day_counts = lit([row.num_trending_days for row in top_rows]).cast("array<bigint>")
    position = array_position(lit(video_ids).cast("array<string>"), col("video_id"))
    return snapshots_df.filter(col("video_id").isin(video_ids)).withColumns(
        {
            "position": position,
            "num_trending_days": get(day_counts, position.cast("int") - 1),
        }
    )


def top_video_snapshots(snapshots_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return a flattened version of `longest_trending`, with one row per snapshot."""
    return get_longest_trending_snapshots(snapshots_df, limit).selectExpr(
        "video_id",
        "num_trending_days",
        "title",
        "description",
        "struct(trending_date AS date, likes, dislikes, views) AS trending_day",
    )


def video_histories(snapshots_df: DataFrame, page_size: int | None = None) -> DataFrame:
    """Return each video's latest title, description and counters, with its snapshot history."""
    return _build_video_histories(
        steps.filter_not_null(snapshots_df, "video_id"), ["video_id"], page_size
    )


def longest_trending(
    snapshots_df: DataFrame, limit: int = 10, page_size: int | None = None
) -> DataFrame:
    """Return the top videos by snapshot count, with their latest metrics and daily history.

    Every snapshot counts as a day, including duplicates and those with an unparseable date.
    """
    top_snapshots_df = get_longest_trending_snapshots(snapshots_df, limit)
    return _build_video_histories(top_snapshots_df, ["position", "video_id"], page_size)


def _build_video_histories(
    snapshots_df: DataFrame, group_keys: list[str], page_size: int | None
) -> DataFrame:
    history_df = snapshots_df.selectExpr(
        *group_keys, *(sort_key.column for sort_key in LATEST_METADATA_ORDER)
    )
    history_df = history_df.selectExpr("*", "trending_date AS date")
    latest_expr = F.min(
        build_sort_struct(history_df, LATEST_METADATA_ORDER, COUNTER_COLUMNS)
    ).alias("latest")
    return select_with_page(
        nest(history_df, group_keys, TRENDING_DAYS, [latest_expr], page_size),
        *group_keys,
        "latest.title",
        "latest.description",
        "latest.views AS latest_views",
        "latest.likes AS latest_likes",
        "latest.dislikes AS latest_dislikes",
        "trending_days",
    )


def weekly_top_category(
    snapshots_df: DataFrame, categories_df: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Return the top category by views gained for each week, ranking the latest week first.

    A video's gain is its maximum minus its minimum views in the week and requires at least two
    snapshots. Categories missing from the lookup table are still eligible and have a null name.
    """
    gains_df = steps.compute_weekly_gains(snapshots_df)
    join_keys = ["start_date", "category_id"]
    top_categories_df = steps.get_weekly_top_categories(
        steps.compute_weekly_category_totals(gains_df)
    ).selectExpr(*join_keys)
    category_videos_df = join_top_ranked(
        gains_df, steps.rank_weeks_by_recency(top_categories_df), join_keys
    )
    # Re-aggregating keeps both `gains_df` subplans identical, so they share one scan and shuffle.
    weeks_df = nest(
        category_videos_df,
        ["position", *join_keys],
        _VIDEO_IDS,
        steps.build_gain_aggregates(),
        page_size,
    )
    return select_with_page(
        with_category_name(weeks_df, categories_df).withColumn(
            "end_date", week_end("start_date")
        ),
        "position",
        "start_date",
        "end_date",
        "category_id",
        "category_name",
        "number_of_videos",
        "total_views",
        "video_ids",
    )


def period_top_tags(
    snapshots_df: DataFrame,
    limit: int = 10,
    count_once: bool = False,
    period_days: int = PERIOD_DAYS,
    page_size: int | None = None,
) -> DataFrame:
    """Return the most used tags in each period, with the IDs of the videos that use them.

    A video is counted once per distinct tag string it had in the period, and again for a tag
    repeated within a string. `count_once` deduplicates by video, tag and period. `end_date` is
    exclusive.
    """
    mentions_df = steps.get_period_tag_mentions(snapshots_df, count_once, period_days)
    top_tags_df = steps.most_used_tags(steps.count_tags(mentions_df), limit)
    tag_videos_df = join_top_ranked(mentions_df, top_tags_df, ["start_date", "tag"])
    tags_df = nest(tag_videos_df, top_tags_df.columns, _VIDEO_IDS, page_size=page_size)
    return select_with_page(
        tags_df.withColumn("end_date", period_end("start_date", period_days)),
        "start_date",
        "end_date",
        "position",
        "tag",
        "number_of_videos",
        "video_ids",
    )


def channels_by_views(
    snapshots_df: DataFrame, limit: int = 20, page_size: int | None = None
) -> DataFrame:
    """Return the top channels by total views, counting each video once at its peak view count.

    The date range covers the peak snapshots of the channel's videos, not its full trending history.
    A video that appears under two channel titles counts toward both.
    """
    peaks_df = steps.get_peak_snapshots(snapshots_df)
    top_channels_df = top_k(
        steps.compute_channel_totals(peaks_df), steps.CHANNEL_VIEWS_ORDER, limit
    )
    channel_videos_df = join_top_ranked(peaks_df, top_channels_df, ["channel_title"])
    return select_with_page(
        nest(
            channel_videos_df,
            top_channels_df.columns,
            _VIDEOS_VIEWS,
            page_size=page_size,
        ),
        "position",
        "channel_title AS channel_name",
        "start_date",
        "end_date",
        "total_views",
        "videos_views",
    )


def channel_day_entries(
    snapshots_df: DataFrame, limit: int = 10, top_videos: int = 10
) -> DataFrame:
    """Return the `channels_by_days` entries as flat rows, with each channel's rank and total."""
    top_snapshots_df = get_longest_trending_snapshots(snapshots_df, top_videos)
    channel_videos_df = top_snapshots_df.selectExpr(
        "channel_title", "video_id", "num_trending_days AS trending_days"
    ).distinct()
    totals_df = channel_videos_df.groupBy("channel_title").agg(
        expr("sum(trending_days * trending_days) AS total_trending_days"),
        expr("collect_list(struct(video_id, trending_days)) AS videos"),
    )
    # At most limit * top_videos rows, regardless of how many channel titles a video has had.
    top_channels_df = top_k(totals_df, _CHANNEL_DAYS_ORDER, limit).selectExpr(
        "position", "channel_title", "total_trending_days", "inline(videos)"
    )
    titles_df = top_snapshots_df.selectExpr("video_id", "title AS video_title")
    return join_top_ranked(titles_df, top_channels_df, ["video_id"])


def channels_by_days(
    snapshots_df: DataFrame,
    limit: int = 10,
    top_videos: int = 10,
    page_size: int | None = None,
) -> DataFrame:
    """Return the channels of the longest-trending videos, ranked by trending days.

    A video with n snapshots produces n entries of n days each for every channel title it has had,
    so it adds n squared to the total. Downstream consumers depend on these totals; use
    `channels_by_days_once` for plain sums.
    """
    return _nest_channel_days(
        channel_day_entries(snapshots_df, limit, top_videos), page_size
    )


def channels_by_days_once(
    snapshots_df: DataFrame,
    limit: int = 10,
    top_videos: int | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Return the top channels by trending days, listing each video once with its latest title.

    All videos are included unless `top_videos` restricts the report to the longest-trending ones.
    """
    filtered_df = steps.filter_not_null(snapshots_df, "video_id")
    if top_videos is not None:
        filtered_df = get_longest_trending_snapshots(filtered_df, top_videos).drop(
            "position"
        )
    totals_df = filtered_df.groupBy("channel_title").agg(
        expr("count(*) AS total_trending_days")
    )
    top_channels_df = top_k(totals_df, _CHANNEL_DAYS_ORDER, limit)
    latest_expr = F.min(
        build_sort_struct(
            filtered_df, steps.LATEST_READING_ORDER + asc("title"), ["title"]
        )
    )
    entries_df = (
        join_top_ranked(filtered_df, top_channels_df, ["channel_title"])
        .groupBy("video_id", *top_channels_df.columns)
        .agg(
            expr("count(*) AS trending_days"), latest_expr["title"].alias("video_title")
        )
    )
    return _nest_channel_days(entries_df, page_size)


def _nest_channel_days(entries_df: DataFrame, page_size: int | None) -> DataFrame:
    group_keys = ["position", "channel_title", "total_trending_days"]
    return select_with_page(
        nest(entries_df, group_keys, _VIDEOS_DAYS, page_size=page_size),
        "position",
        "channel_title AS channel_name",
        "total_trending_days",
        "videos_days",
    )


def category_best_ratio(
    snapshots_df: DataFrame,
    categories_df: DataFrame,
    limit: int = 10,
    min_views: int = steps.MIN_VIEWS,
) -> DataFrame:
    """Return the top videos by like/dislike ratio for each category in the lookup table.

    Each video is ranked by its best-rated snapshot with more than `min_views` views, within that
    snapshot's category. Videos without dislikes have a null ratio; they are kept but rank last.
    """
    best_rated_df = steps.get_best_rated_snapshots(snapshots_df, min_views)
    return format_ratio_ranking(
        steps.get_best_rated_per_category(best_rated_df, limit), categories_df
    )


def format_ratio_ranking(ranked_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Convert a ranking to the `category_best_ratio` schema, dropping unmatched categories."""
    return with_category_name(ranked_df, categories_df, "inner").selectExpr(
        "category_id",
        "category_name",
        "position",
        "video_id",
        "video_title",
        "ratio_likes_dislikes",
        "views",
    )
