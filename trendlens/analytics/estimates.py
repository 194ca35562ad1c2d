"""Approximate analytics using sketches: fixed-size, mergeable summaries built per task."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    least,
    percentile_approx,
    theta_sketch_agg,
)

from trendlens.functions.calendar import PERIOD_DAYS
from trendlens.plans import steps
from trendlens.sources.tables import read_categories, read_snapshots
from trendlens.storage.versioned import KeyedTable
from trendlens.storage.workspace import checkpoint, generate_unique_path

# With 2^14 entries the standard error is below 1%, so a 5% tolerance exceeds five standard errors.
_LOG2_ENTRIES = 14


def _hash_for_sketch(column: str) -> Column:
    # Sketches ignore empty strings, so hash the values to have them counted. Nulls are preserved.
    return expr(f"IF({column} IS NULL, NULL, xxhash64({column}))")


class ReachSketches:
    """Persisted HyperLogLog sketches of videos and channels per day and category.

    Each sketch is at most a few kilobytes. Distinct counts for any date range or set of categories
    can be estimated without rereading the snapshots.
    """

    _SCHEMA = "trending_date date, category_id string, videos binary, channels binary"
    _KEYS = ("trending_date", "category_id")

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self._SCHEMA, self._KEYS)

    def add(self, snapshots: DataFrame) -> None:
        """Merge snapshots into the stored sketches. Re-adding snapshots does not double count."""
        sketches = (
            steps.filter_dated_snapshots(snapshots, "category_id")
            .groupBy(*self._KEYS)
            .agg(
                hll_sketch_agg(_hash_for_sketch("video_id"), _LOG2_ENTRIES).alias(
                    "videos"
                ),
                hll_sketch_agg(_hash_for_sketch("channel_title"), _LOG2_ENTRIES).alias(
                    "channels"
                ),
            )
        )
        if self.table.commits():
            sketches = checkpoint(sketches)
            sketches = (
                sketches.unionByName(self.table.read(matching=sketches))
                .groupBy(*self._KEYS)
                .agg(
                    expr("hll_union_agg(videos) AS videos"),
                    expr("hll_union_agg(channels) AS channels"),
                )
            )
        self.table.add(sketches)

    def estimate(self, period_days: int = PERIOD_DAYS) -> DataFrame:
        """Estimate distinct videos and channels per period and category; null keys mark totals."""
        return (
            steps.with_period(self.table.read(), period_days)
            .cube("start_date", "category_id")
            .agg(
                expr("hll_sketch_estimate(hll_union_agg(videos)) AS videos"),
                expr("hll_sketch_estimate(hll_union_agg(channels)) AS channels"),
            )
        )


def estimate_view_quantiles(snapshots: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 views per category and week, with the exact min and max.

    Each quantile is an observed value with a relative rank error of at most 1/`accuracy`.
    """
    return (
        steps.with_week(
            steps.filter_not_null(snapshots, "category_id", "trending_date", "views")
        )
        .groupBy("category_id", "start_date")
        .agg(
            expr("count(*) AS snapshots"),
            expr("min(views) AS min_views"),
            percentile_approx("views", [0.5, 0.9, 0.99], accuracy).alias("quantiles"),
            expr("max(views) AS max_views"),
        )
        .selectExpr(
            "category_id",
            "start_date",
            "snapshots",
            "min_views",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
            "max_views",
        )
    )


def find_heavy_hitter_tags(
    snapshots: DataFrame, min_share: float = 0.002, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Find tags with at least `min_share` of a period's mentions, using a frequent-items sketch.

    Every tag occurrence in a snapshot is a mention. There are no false negatives, no tag below half
    the threshold is reported, and the count error is at most a quarter of the threshold.
    """
    # A sketch that tracks m items has an error below 3.5 / m of the total count.
    max_items_tracked = int(16 / min_share)
    top_k = int(2 / min_share)
    tagged = steps.with_period(
        steps.filter_not_null(snapshots, "trending_date", "tags"), period_days
    )
    return (
        steps.explode_tags(tagged)
        .groupBy("start_date")
        .agg(
            expr(f"approx_top_k(tag, {top_k}, {max_items_tracked}) AS leaders"),
            expr("count(*) AS total_mentions"),
        )
        .selectExpr(
            "start_date", "inline(leaders) AS (tag, mentions)", "total_mentions"
        )
        .filter(col("mentions") >= 0.75 * min_share * col("total_mentions"))
    )


def estimate_category_tag_overlap(
    snapshots: DataFrame, categories: DataFrame
) -> DataFrame:
    """Estimate the tag union and intersection sizes for each pair of known categories.

    Each category's tags are reduced to one theta sketch, so the comparison cost depends only on
    the number of categories.
    """
    matched = snapshots.join(categories, expr("category_id = id"), "left_semi")
    raw_tags = (
        steps.filter_not_null(matched, "tags")
        .selectExpr("category_id", "tags")
        .distinct()
    )
    sketches = (
        steps.explode_tags(raw_tags)
        .groupBy("category_id")
        .agg(theta_sketch_agg(_hash_for_sketch("tag"), _LOG2_ENTRIES).alias("tags"))
        .agg(expr("sort_array(collect_list(struct(category_id, tags))) AS listed"))
    )
    return (
        sketches.selectExpr("listed", "posexplode(listed) AS (index, a)")
        .selectExpr("a", "explode(slice(listed, index + 2, size(listed))) AS b")
        .selectExpr(
            "a.category_id AS category_a",
            "b.category_id AS category_b",
            f"theta_sketch_estimate(theta_union(a.tags, b.tags, {_LOG2_ENTRIES})) AS union_tags",
            "theta_sketch_estimate(theta_intersection(a.tags, b.tags)) AS shared_tags",
        )
        .withColumn("shared_tags", least("shared_tags", "union_tags"))
    )


def run_distinct_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist the archive's daily sketches and estimate its distinct videos and channels."""
    sketches = ReachSketches(
        spark, output_dir or generate_unique_path(spark, "reach-summaries")
    )
    sketches.add(read_snapshots(spark, data_dir))
    return sketches.estimate()


def run_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate view quantiles of trending videos per category and week."""
    return estimate_view_quantiles(read_snapshots(spark, data_dir))


def run_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent tags in each 30-day period."""
    return find_heavy_hitter_tags(read_snapshots(spark, data_dir))


def run_category_tag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tag overlap between each pair of categories."""
    return estimate_category_tag_overlap(
        read_snapshots(spark, data_dir), read_categories(spark, data_dir)
    )
