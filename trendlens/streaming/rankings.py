"""Streaming jobs that incrementally maintain the report rankings from the feed.

The state store holds one small min/max aggregate per video, so duplicate and late deliveries need
no special handling. Each micro-batch emits only the updated aggregates, which are applied to the
stored totals and rankings without a full recompute. Previous values are read only from the
affected week partitions, so the cost of a batch doesn't grow with the history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from trendlens.functions.calendar import period_end, week_end, week_number
from trendlens.functions.ordering import build_sort_struct
from trendlens.operators.joins import join_null_safe
from trendlens.operators.ranking import top_k
from trendlens.plans import steps
from trendlens.plans.reports import format_ratio_ranking
from trendlens.sources.categories import with_category_name
from trendlens.sources.snapshots import parse_snapshots
from trendlens.storage.versioned import KeyedTable, VersionedTable
from trendlens.streaming.live_job import StreamingJob, commit_batch

# Video counts and view totals, stored in a form that supports retracting videos.
_AGGREGATE_SCHEMA = "videos bigint, videos_with_views bigint, views bigint"


def _update_aggregates(
    aggregates_df: DataFrame, keys: list[str], removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Retract the `removed` videos from their groups' aggregates and apply the `added` ones."""
    for sign, videos_df in ((-1, removed), (1, added)):
        aggregates_df = aggregates_df.unionByName(
            videos_df.selectExpr(
                *keys,
                f"{sign}L AS videos",
                f"IF(views IS NULL, 0L, {sign}L) AS videos_with_views",
                f"{sign} * coalesce(views, 0) AS views",
            )
        )
    sums = (
        expr(f"sum({name}) AS {name}")
        for name in ("videos", "videos_with_views", "views")
    )
    return aggregates_df.groupBy(*keys).agg(*sums).filter("videos > 0")


def _upsert(target_df: DataFrame, updates_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return `target_df` with `updates_df` upserted on `keys`."""
    unchanged_df = join_null_safe(
        target_df, updates_df.selectExpr(*keys), keys, "left_anti"
    )
    return unchanged_df.selectExpr(*updates_df.columns).union(updates_df)


class WeeklyTopCategory(StreamingJob):
    """Maintains each week's top category, counting videos with two or more deliveries that week."""

    columns = ("delivery_id", "video_id", "trending_date", "category_id", "views")

    _WEEK_CATEGORY = ["start_date", "category_id"]

    def __init__(self, spark: SparkSession, path: str, categories: DataFrame):
        super().__init__(spark, path)
        self.categories = categories
        key_ddl = "start_date date, category_id string"
        self.gains = KeyedTable(
            self.spark,
            f"{path}/gains",
            f"video_id string, {key_ddl}, views bigint",
            ["video_id", *self._WEEK_CATEGORY],
            partition=week_number("start_date"),
        )
        self.tallies = VersionedTable(
            self.spark, f"{path}/tallies", f"{key_ddl}, {_AGGREGATE_SCHEMA}"
        )
        self.winners = VersionedTable(
            self.spark,
            f"{path}/winners",
            """start_date date, end_date date, category_id string, category_name string,
               number_of_videos bigint, total_views bigint""",
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            steps.with_week(steps.filter_dated_snapshots(parse_snapshots(stream_df)))
            .groupBy(*self.gains.keys)
            .agg(
                expr("min(delivery_id) < max(delivery_id) AS seen_twice"),
                expr("max(views) - min(views) AS views"),
            )
            .filter("seen_twice")
            .drop("seen_twice")
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_batch(self.gains, batch_df, batch_id)
        batch_df = self.gains.read_added(batch_id)
        aggregates_df = _update_aggregates(
            self.tallies.read(before=batch_id),
            self._WEEK_CATEGORY,
            removed=self.gains.read(before=batch_id, matching=batch_df),
            added=batch_df,
        )
        self.tallies.replace(aggregates_df, batch_id)
        totals_df = self.tallies.read().selectExpr(
            *self._WEEK_CATEGORY,
            "videos AS number_of_videos",
            "IF(videos_with_views > 0, views, NULL) AS total_views",
        )
        top_df = steps.get_weekly_top_categories(totals_df).withColumn(
            "end_date", week_end("start_date")
        )
        self.winners.replace(with_category_name(top_df, self.categories), batch_id)

    def read(self) -> DataFrame:
        return self.winners.read()


class PeriodTopTags(StreamingJob):
    """Maintains video counts per period and tag, and each period's most used tags."""

    columns = ("video_id", "trending_date", "tags")

    def __init__(self, spark: SparkSession, path: str, limit: int = 10):
        super().__init__(spark, path)
        self.limit = limit
        self.counts = KeyedTable(
            self.spark,
            f"{path}/counts",
            "start_date date, tag string, number_of_videos bigint",
            ["tag", "start_date"],
            partition="unix_date(start_date)",
        )
        self.leaders = VersionedTable(
            self.spark,
            f"{path}/leaders",
            "start_date date, end_date date, position bigint, tag string, number_of_videos bigint",
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        # Deduplicate tag strings before exploding, so a video's tags enter state once per period.
        tags_df = steps.get_period_tag_texts(
            steps.filter_dated_snapshots(parse_snapshots(stream_df))
        )
        return steps.count_tags(steps.explode_tags(tags_df).dropDuplicates())

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_batch(self.counts, batch_df, batch_id)
        batch_df = self.counts.read_added(batch_id)
        # Counts never decrease, so only previous top tags and updated tags can be in the top k.
        candidates_df = _upsert(
            self.leaders.read(before=batch_id), batch_df, self.counts.keys
        )
        top_df = steps.most_used_tags(candidates_df, self.limit)
        self.leaders.replace(
            top_df.withColumn("end_date", period_end("start_date")), batch_id
        )

    def read(self) -> DataFrame:
        return self.leaders.read()


class ChannelsByViews(StreamingJob):
    """Maintains the top channels by views, counting each video once at its peak so far."""

    columns = ("video_id", "trending_date", "channel_title", "views")

    # Aggregate by peak date so a channel's start and end dates stay correct when a peak moves.
    _CHANNEL_DAY = ["channel_title", "trending_date"]
    _CHANNEL_VIDEO = ["channel_title", "video_id"]
    _WEEK = f"coalesce({week_number('trending_date')}, -1)"
    _CHANNEL_BUCKETS = 32

    def __init__(self, spark: SparkSession, path: str, limit: int = 20):
        super().__init__(spark, path)
        self.limit = limit
        key_ddl = "channel_title string, trending_date date"
        # Peak history per video, partitioned by peak week; `weeks` lists all weeks it appeared in.
        self.peaks = KeyedTable(
            self.spark,
            f"{path}/peaks",
            f"video_id string, {key_ddl}, views bigint, week int, weeks array<int>",
            [*self._CHANNEL_VIDEO, "week"],
            partition="week",
        )
        self.tallies = KeyedTable(
            self.spark,
            f"{path}/tallies",
            f"{key_ddl}, {_AGGREGATE_SCHEMA}",
            ["channel_title"],
            partition=f"pmod(hash(channel_title), {self._CHANNEL_BUCKETS})",
        )
        self.leaders = VersionedTable(
            self.spark,
            f"{path}/leaders",
            """position bigint, channel_name string, start_date date, end_date date,
               total_views bigint, videos bigint""",
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            parse_snapshots(stream_df)
            .groupBy(*self._CHANNEL_VIDEO)
            .agg(
                expr("max(struct(views, trending_date)) AS peak"),
                expr(f"collect_set({self._WEEK}) AS weeks"),
            )
            .selectExpr(*self._CHANNEL_VIDEO, "peak.*", "weeks")
            .withColumn("week", expr(self._WEEK))
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_batch(self.peaks, batch_df, batch_id)
        batch_df = self.peaks.read_added(batch_id)
        aggregates_df = _update_aggregates(
            self.tallies.read(before=batch_id, matching=batch_df),
            self._CHANNEL_DAY,
            removed=self._former_peaks(batch_df, batch_id),
            added=batch_df,
        )
        self.tallies.add(aggregates_df, batch_id)

        candidates_df = updated_df = self._totals(self.tallies.read_added(batch_id))
        if self.leaders.commits(before=batch_id):
            top_df = self.leaders.read(before=batch_id)
            top_df = top_df.withColumnRenamed("channel_name", "channel_title")
            candidates_df = _upsert(top_df, updated_df, ["channel_title"])
            # Unchanged channels can only enter the top k if negative views lower a top-k total.
            previous_df = top_df.selectExpr(
                "channel_title", "total_views AS former_views"
            )
            comparison_df = join_null_safe(updated_df, previous_df, ["channel_title"])
            if not comparison_df.filter("total_views < former_views").isEmpty():
                candidates_df = self._totals(self.tallies.read())
        top_df = top_k(candidates_df, steps.CHANNEL_VIEWS_ORDER, self.limit)
        self.leaders.replace(
            top_df.withColumnRenamed("channel_title", "channel_name"), batch_id
        )

    def _former_peaks(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return each updated video's previous peak: its stored maximum, as peaks only increase."""
        weeks = {
            r.week
            for r in batch_df.selectExpr("explode(weeks) week").distinct().collect()
        }
        peaks_df = self.peaks.read(before=batch_id, only=weeks)
        keys_df = batch_df.select(*self._CHANNEL_VIDEO)
        return (
            join_null_safe(peaks_df, keys_df, self._CHANNEL_VIDEO, "left_semi")
            .groupBy(*self._CHANNEL_VIDEO)
            .agg(expr("max(struct(views, trending_date)) AS peak"))
            .select("channel_title", "peak.*")
        )

    @staticmethod
    def _totals(aggregates_df: DataFrame) -> DataFrame:
        return aggregates_df.groupBy("channel_title").agg(
            expr("min(trending_date) AS start_date"),
            expr("max(trending_date) AS end_date"),
            expr("sum(views) FILTER (WHERE videos_with_views > 0) AS total_views"),
            expr("sum(videos) AS videos"),
        )

    def read(self) -> DataFrame:
        return self.leaders.read()


class CategoryBestRatio(StreamingJob):
    """Maintains the top videos by like/dislike ratio for each category in `categories`."""

    columns = ("video_id", "title", "category_id", "views", "likes", "dislikes")

    _BEST_SCHEMA = """
        video_id string, category_id string, video_title string, views bigint,
        ratio_likes_dislikes double"""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        categories: DataFrame,
        limit: int = 10,
        min_views: int = steps.MIN_VIEWS,
    ):
        super().__init__(spark, path)
        self.categories = categories
        self.limit = limit
        self.min_views = min_views
        self.best = KeyedTable(
            self.spark, f"{path}/best", self._BEST_SCHEMA, ["video_id"]
        )
        self.leaders = VersionedTable(
            self.spark, f"{path}/leaders", f"{self._BEST_SCHEMA}, position bigint"
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        ratios_df = steps.compute_like_ratios(
            parse_snapshots(stream_df), self.min_views
        )
        fields = [sort_key.column for sort_key in steps.BEST_RATED_READING_ORDER]
        return (
            ratios_df.groupBy("video_id")
            .agg(
                F.min(
                    build_sort_struct(ratios_df, steps.BEST_RATED_READING_ORDER, fields)
                ).alias("best")
            )
            .selectExpr("video_id", *(f"best.{field}" for field in fields))
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_batch(self.best, batch_df, batch_id)
        batch_df = self.best.read_added(batch_id)
        top_df = self.leaders.read(before=batch_id)
        candidates_df = _upsert(top_df, batch_df, ["video_id"])
        # A video's best ratio never decreases, so unchanged videos can only enter the top k when a
        # ranked video moves to another category. Only that case requires a full table scan.
        updated_df = batch_df.selectExpr("video_id", "category_id AS now_in")
        moved_df = join_null_safe(top_df, updated_df, ["video_id"]).filter(
            "NOT category_id <=> now_in"
        )
        if not moved_df.isEmpty():
            affected_df = moved_df.select("category_id")
            videos_df = join_null_safe(
                self.best.read(), affected_df, ["category_id"], "left_semi"
            )
            candidates_df = candidates_df.unionByName(videos_df).distinct()
        self.leaders.replace(
            steps.get_best_rated_per_category(candidates_df, self.limit), batch_id
        )

    def read(self) -> DataFrame:
        return format_ratio_ranking(self.leaders.read(), self.categories)
