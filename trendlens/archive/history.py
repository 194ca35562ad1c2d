"""Video history as a slowly changing dimension (SCD Type 2) and as a JSON Lines export."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, equal_null, lag, lead, row_number, struct

from trendlens.functions.ordering import asc
from trendlens.plans import steps
from trendlens.plans.reports import video_histories
from trendlens.sources.tables import read_snapshots
from trendlens.storage.json_lines import export_json_lines
from trendlens.storage.workspace import generate_unique_path

_VERSIONED_COLUMNS = ["title", "channel_title", "category_id", "tags"]


def build_version_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each video's title, channel, category and tags.

    `valid_to` is the next version's `valid_from`, or null for the current version. Gaps in
    trending dates don't close a version, and reverting to earlier values starts a new one.
    """
    daily_snapshots = steps.get_daily_readings(
        snapshots, steps.HIGHEST_READING_ORDER + asc(*_VERSIONED_COLUMNS)
    )
    date_window = steps.video_date_window()
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_values = struct(*_VERSIONED_COLUMNS)
    version_starts = daily_snapshots.withColumns(
        {
            "unchanged": equal_null(
                tracked_values, lag(tracked_values).over(date_window)
            ),
            "day": row_number().over(date_window),
            "last_day": count("*").over(unbounded_window),
        }
    ).filter("NOT unchanged")
    return version_starts.withColumns(
        {
            "version": row_number().over(date_window),
            "valid_to": lead("trending_date").over(date_window),
            "next_day": lead("day").over(date_window),
        }
    ).selectExpr(
        "video_id",
        "bigint(version) AS version",
        "trending_date AS valid_from",
        "valid_to",
        *_VERSIONED_COLUMNS,
        "coalesce(next_day, last_day + 1) - day AS days_seen",
    )


def run_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of every video in the archive."""
    return build_version_history(read_snapshots(spark, data_dir))


def run_export_video_histories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each video's latest metrics and daily history as one JSON line, and read it back."""
    histories = video_histories(read_snapshots(spark, data_dir))
    return export_json_lines(
        histories, output_dir or generate_unique_path(spark, "video-histories")
    )
