"""Streaming jobs that track per-video state, trending streaks and view surges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from trendlens.functions.calendar import week_number
from trendlens.operators.intervals import merge_spans
from trendlens.operators.joins import join_null_safe
from trendlens.operators.threshold_join import join_at_least
from trendlens.plans import steps
from trendlens.sources.snapshots import COUNTER_COLUMNS, parse_snapshots
from trendlens.storage.versioned import KeyedTable, PartitionedLog, VersionedTable
from trendlens.streaming.live_job import StreamingJob, commit_batch


class LatestVideoState(StreamingJob):
    """Maintains each video's latest record, first trending date and peak view count.

    The latest record is the last one received for the most recent trending date. A correction for
    that date replaces it even if its counters are lower; a late row for an earlier date does not.
    """

    # Ordering columns for selecting the latest record; delivery_id is the tiebreaker.
    _CURRENT = ("trending_date", "received_at", "delivery_id")
    _SHOWN = ("title", "channel_title", "category_id", *COUNTER_COLUMNS)
    columns = ("video_id", *_CURRENT, *_SHOWN)

    _SCHEMA = """
        video_id string, delivery_id bigint, trending_date date, title string,
        channel_title string, category_id string, views bigint, likes bigint, dislikes bigint,
        first_date date, peak_views bigint"""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = KeyedTable(
            self.spark, f"{path}/videos", self._SCHEMA, ["video_id"]
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return (
            steps.filter_dated_snapshots(parse_snapshots(stream))
            .groupBy("video_id")
            .agg(
                F.max(struct(*self._CURRENT, *self._SHOWN)).alias("current"),
                expr("min(trending_date) AS first_date"),
                expr("max(views) AS peak_views"),
            )
            .selectExpr("video_id", "current.*", "first_date", "peak_views")
            .drop("received_at")
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_batch(self.table, batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


def _merge_spans_into_streaks(spans: DataFrame) -> DataFrame:
    streaks = merge_spans(spans, ["video_id"], [expr("max(peak_views) AS peak_views")])
    length_expr = "datediff(end_date, start_date) + 1L AS streak_days"
    return streaks.selectExpr(
        "video_id", "start_date", "end_date", length_expr, "peak_views"
    )


class _StreakTable(PartitionedLog):
    """Streaks partitioned by the week of their end date.

    Streaks only grow, so merging the stored spans collapses older versions into the latest one.
    """

    def _current(self, stored_spans: DataFrame) -> DataFrame:
        return _merge_spans_into_streaks(stored_spans)

    def ending_from(self, min_week: int, before: int) -> DataFrame:
        """Return all stored spans that end in `min_week` or later."""
        return self._scan_partitions(
            before, {w for w in self._holders(before) if w >= min_week}
        )


class TrendingStreaks(StreamingJob):
    """Maintains each video's streaks of consecutive trending days.

    A late-arriving day that fills a gap merges two streaks.

    The stored streaks are the only state: each batch merges its days into its videos' existing
    streaks that extend to at least the day before the batch's earliest date.
    """

    output_mode = "append"
    columns = ("video_id", "trending_date", "views")

    _SCHEMA = """
        video_id string, start_date date, end_date date, streak_days bigint, peak_views bigint"""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = _StreakTable(
            self.spark,
            f"{path}/streaks",
            self._SCHEMA,
            partition=week_number("end_date"),
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return steps.filter_dated_snapshots(parse_snapshots(stream)).selectExpr(
            "video_id",
            "trending_date AS start_date",
            "trending_date AS end_date",
            "views",
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_spans = batch_df.groupBy("video_id", "start_date", "end_date").agg(
            expr("max(views) AS peak_views")
        )
        min_week = batch_df.selectExpr(week_number("min(start_date) - 1")).first()[0]
        if min_week is not None:
            recent = self.table.ending_from(min_week, before=batch_id).select(
                *daily_spans.columns
            )
            existing = recent.join(
                daily_spans.select("video_id"), "video_id", "left_semi"
            )
            self.table.add(
                _merge_spans_into_streaks(existing.unionByName(daily_spans)), batch_id
            )

    def read(self) -> DataFrame:
        return self.table.read()


class ViewSurges(StreamingJob):
    """Appends an alert whenever a video's views grow by at least `factor` day over day.

    Each alert covers a pair of deliveries and is emitted once both have arrived, in either order.
    Corrections generate their own alerts and never retract existing ones.

    Each batch is joined to the stored readings for the same videos on adjacent days. A Spark
    stream-stream join would instead compare all deliveries for a video and day in a single task.
    """

    output_mode = "append"
    columns = ("delivery_id", "video_id", "trending_date", "views")

    _SCHEMA = """
        delivery_id bigint, previous_delivery_id bigint, video_id string, trending_date date,
        views bigint, previous_views bigint"""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        factor: float = 1.5,
        min_views: int = steps.MIN_VIEWS,
    ):
        super().__init__(spark, path)
        self.factor = factor
        self.min_views = min_views
        self.readings = PartitionedLog(
            self.spark,
            f"{path}/readings",
            "delivery_id bigint, video_id string, trending_date date, views bigint",
            partition="unix_date(trending_date)",
        )
        self.table = VersionedTable(self.spark, f"{path}/alerts", self._SCHEMA)

    def changes(self, stream: DataFrame) -> DataFrame:
        return steps.filter_dated_snapshots(parse_snapshots(stream)).filter("views > 0")

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        days = {
            d + offset
            for d in self.readings.partitions_of(batch_df)
            for offset in (-1, 0, 1)
        }
        stored = self.readings.read(before=batch_id, only=days)
        deduplicated = join_null_safe(
            batch_df.distinct(), stored, self.columns, "left_anti"
        )
        self.readings.add(deduplicated, batch_id)

        new = self.readings.read_added(batch_id)
        old = join_null_safe(
            stored, new.select("video_id").distinct(), ["video_id"], "left_semi"
        )
        readings = new.selectExpr("*", "true AS is_new").union(
            old.selectExpr("*", "false")
        )
        self.table.add(self._alerts(readings), batch_id)

    def _alerts(self, readings: DataFrame) -> DataFrame:
        """Return surge alerts for pairs of readings where at least one has `is_new` set."""
        current = steps.filter_by_min_views(readings, self.min_views)
        # Key each previous reading by the next day and the `is_new` values it can join to:
        # new readings match both new and old ones, while old readings match only new ones.
        previous = readings.selectExpr(
            "video_id",
            "date_add(trending_date, 1) AS trending_date",
            "explode(IF(is_new, array(true, false), array(true))) AS is_new",
            "delivery_id AS previous_delivery_id",
            "views AS previous_views",
            f"{self.factor} * views AS needed",
        )
        keys = ["video_id", "trending_date", "is_new"]
        return join_at_least(current, previous, keys, "views", "needed").drop(
            "is_new", "needed"
        )

    def read(self) -> DataFrame:
        return self.table.read()
