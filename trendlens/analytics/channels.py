"""Channel analytics. Channels are identified only by title, a key that can be heavily skewed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, expr

from trendlens.functions.calendar import week_end
from trendlens.functions.ordering import asc, desc, build_sort_struct
from trendlens.operators.graph import connected_components
from trendlens.operators.joins import join_null_safe
from trendlens.operators.ranking import rank_all, top_k_per_group
from trendlens.operators.similarity import similar_pairs
from trendlens.operators.vocabulary import materialize_set_members
from trendlens.plans import steps
from trendlens.sources.tables import read_snapshots
from trendlens.storage.workspace import checkpoint, store


def channel_scorecard(snapshots: DataFrame) -> DataFrame:
    """Summarize each channel's videos, trending days, and views and votes at each video's peak."""
    valid = steps.filter_not_null(snapshots, "channel_title", "video_id")
    peak_sort_key = build_sort_struct(
        valid,
        steps.PEAK_READING_ORDER + desc("likes", "dislikes"),
        ["views", "likes", "dislikes"],
    )
    videos = (
        valid.groupBy("video_id", "channel_title")
        .agg(
            F.min(peak_sort_key).alias("peak"),
            expr("collect_set(trending_date) AS days"),
        )
        .selectExpr(
            "channel_title",
            "video_id",
            "size(days) AS video_days",
            "array_min(days) AS first_date",
            "array_max(days) AS last_date",
            "peak.views",
            "peak.likes",
            "peak.dislikes",
            "int(peak.views IS NOT NULL) AS has_views",
        )
    )
    # Derive the median from ranks, since the median aggregate buffers all of a channel's values.
    ranked = rank_all(
        videos,
        ["channel_title"],
        desc("views") + asc("video_id"),
        sums={"counted": "has_views"},
    )
    is_median_row = "position IN ((counted + 1) DIV 2, counted DIV 2 + 1)"
    return ranked.groupBy("channel_title").agg(
        expr("count(*) AS videos"),
        expr("sum(video_days) AS video_days"),
        expr("min(first_date) AS first_date"),
        expr("max(last_date) AS last_date"),
        expr("sum(views) AS total_views"),
        expr(f"avg(views) FILTER (WHERE {is_median_row}) AS median_views"),
        expr("try_divide(sum(likes), sum(dislikes)) AS ratio_likes_dislikes"),
        expr("min_by(video_id, position) AS top_video_id"),
    )


def build_leaderboard_history(snapshots: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top channels by cumulative views as of the end of each week with data.

    Scans the snapshots once rather than once per week: each video contributes the weekly increase
    in its peak views, and a channel's total is the running sum of those deltas.
    """
    video_window = Window.partitionBy("video_id", "channel_title").orderBy("start_date")
    previous_peak = F.max("views").over(
        video_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    weekly_deltas = (
        steps.with_week(
            steps.filter_dated_snapshots(snapshots, "channel_title", "views")
        )
        .groupBy("video_id", "channel_title", "start_date")
        .agg(expr("max(views) AS views"))
        .withColumn("peak", previous_peak)
        .groupBy("channel_title", "start_date")
        .agg(
            expr("sum(greatest(views, peak) - coalesce(peak, 0)) AS added_views"),
            expr("count_if(peak IS NULL) AS added_videos"),
        )
    )
    over_clause = "OVER (PARTITION BY channel_title ORDER BY start_date)"
    totals = weekly_deltas.selectExpr(
        "channel_title",
        "start_date AS valid_from",
        f"lead(start_date) {over_clause} AS valid_to",
        f"sum(added_views) {over_clause} AS total_views",
        f"sum(added_videos) {over_clause} AS videos",
    )
    # Only the top `limit` rows per validity interval can reach the leaderboard. Prune the rest
    # before exploding to weeks, so the row count is bounded by the date range.
    candidates = checkpoint(
        top_k_per_group(
            totals, ["valid_from", "valid_to"], steps.CHANNEL_VIEWS_ORDER, limit
        )
    )
    valid_weeks = (
        "filter(weeks, week -> week >= valid_from AND (week >= valid_to) IS NOT TRUE)"
    )
    weekly = (
        candidates.withColumn(
            "weeks", candidates.agg(collect_set("valid_from")).scalar()
        )
        .selectExpr(
            f"explode({valid_weeks}) AS week", "channel_title", "total_views", "videos"
        )
        .withColumn("as_of_date", week_end("week"))
    )
    return top_k_per_group(
        weekly, ["as_of_date"], steps.CHANNEL_VIEWS_ORDER, limit
    ).selectExpr("as_of_date", "position", "channel_title", "total_views", "videos")


def group_channel_aliases(snapshots: DataFrame) -> DataFrame:
    """Group channel titles connected by shared videos and return each with its group's totals.

    A renamed channel keeps its videos, so it is counted once instead of once per title.
    """
    channel_videos = store(
        steps.filter_not_null(snapshots, "channel_title", "video_id")
        .groupBy("video_id", "channel_title")
        .agg(expr("max(views) AS views"), expr("max(trending_date) AS last_date")),
        "channel-videos",
    )
    # Link each of a video's channel titles to the minimum one, and count the video only under it.
    videos = channel_videos.groupBy("video_id").agg(
        expr("min(channel_title) AS first_title"), expr("max(views) AS peak")
    )
    edges = store(
        join_null_safe(channel_videos, videos, ["video_id"])
        .groupBy("channel_title", "first_title")
        .agg(
            expr("max(last_date) AS last_date"),
            expr("count_if(channel_title = first_title) AS videos"),
            expr("sum(peak) FILTER (WHERE channel_title = first_title) AS views"),
        ),
        "channel-links",
    )
    components = connected_components(
        edges.selectExpr("channel_title AS a", "first_title AS b")
    )
    titles = (
        edges.groupBy("channel_title")
        .agg(
            expr("max(last_date) AS last_date"),
            expr("sum(videos) AS videos"),
            expr("sum(views) AS views"),
        )
        .join(components, expr("channel_title = node"), "left")
        .withColumn("group_title", coalesce("component", "channel_title"))
    )
    recency_key = build_sort_struct(
        titles, desc("last_date") + asc("channel_title"), ["channel_title"]
    )
    groups = titles.groupBy("group_title").agg(
        expr("count(*) AS group_size"),
        F.min(recency_key)["channel_title"].alias("current_title"),
        expr("sum(videos) AS group_videos"),
        expr("sum(views) AS group_views"),
    )
    return join_null_safe(
        titles.select("channel_title", "group_title"), groups, ["group_title"]
    )


def find_similar_channels(
    snapshots: DataFrame, min_similarity: float = 0.5, min_tags: int = 10
) -> DataFrame:
    """Find all channel pairs whose tag sets have a Jaccard similarity >= `min_similarity`."""
    tags = steps.get_distinct_tags(
        steps.filter_not_null(snapshots, "channel_title", "tags"), ["channel_title"]
    )
    pairs = similar_pairs(
        materialize_set_members(tags, "channel_title", "tag"), min_similarity, min_tags
    )
    return pairs.selectExpr(
        "owner_a AS channel_a",
        "owner_b AS channel_b",
        "size_a AS tags_a",
        "size_b AS tags_b",
        "shared AS shared_tags",
        "similarity",
    )


def run_channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics for each channel."""
    return channel_scorecard(read_snapshots(spark, data_dir))


def run_leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 channels by views as of the end of each week."""
    return build_leaderboard_history(read_snapshots(spark, data_dir))


def run_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channel titles by the videos they share."""
    return group_channel_aliases(read_snapshots(spark, data_dir))


def run_similar_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channels with similar tags, such as competitors or affiliated channels."""
    return find_similar_channels(read_snapshots(spark, data_dir))
