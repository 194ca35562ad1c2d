"""Snapshot deduplication and feed upserts, keyed on video and date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from trendlens.functions.calendar import week_start
from trendlens.functions.ordering import asc, desc, build_sort_struct
from trendlens.operators.ranking import first_per_group
from trendlens.operators.repeated_keys import split_duplicate_keys
from trendlens.plans import steps
from trendlens.sources.snapshots import COUNTER_COLUMNS, SNAPSHOT_COLUMNS, TYPED_SCHEMA
from trendlens.sources.tables import read_feed, read_snapshots
from trendlens.storage.versioned import DatePartitionedTable
from trendlens.storage.workspace import generate_unique_path

_KEY_COLUMNS = ["video_id", "trending_date"]
_VALUE_COLUMNS = [column for column in SNAPSHOT_COLUMNS if column not in _KEY_COLUMNS]
_SNAPSHOT_DEDUP_ORDER = steps.HIGHEST_READING_ORDER + asc(
    "title", "channel_title", "category_id", "tags", "description"
)
# Both columns are null for archive rows and nulls sort last, so any delivery takes precedence.
_LATEST_DELIVERY_ORDER = desc("received_at", "delivery_id")


def one_snapshot_per_day(snapshots: DataFrame) -> DataFrame:
    """Deduplicate to the highest reading per video and day, with a count and a conflict flag."""
    # The sort order covers every column, so min equals max only if all rows are identical.
    sort_struct = build_sort_struct(snapshots, _SNAPSHOT_DEDUP_ORDER, COUNTER_COLUMNS)
    return (
        steps.filter_dated_snapshots(snapshots)
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.min(sort_struct).alias("best"),
            F.max(sort_struct).alias("worst"),
            expr("count(*) AS readings"),
        )
        .selectExpr(
            *_KEY_COLUMNS,
            *(f"best.{column}" for column in _VALUE_COLUMNS),
            "readings",
            "best != worst AS conflicting",
        )
    )


class KeyedArchive:
    """A stored table with one row per video and day, partitioned by week.

    Each row records its source delivery, which makes merges idempotent and order-independent:
    the most recently received delivery always takes precedence.
    """

    _SCHEMA = f"{TYPED_SCHEMA}, received_at timestamp, delivery_id bigint, archived boolean, week date"

    def __init__(self, spark: SparkSession, path: str):
        self.table = DatePartitionedTable(
            spark, path, self._SCHEMA, "week", sort_by=_KEY_COLUMNS
        )

    def load(self, snapshots: DataFrame) -> None:
        """Overwrite the table with the highest reading per video and day."""
        unique, duplicates = split_duplicate_keys(
            steps.filter_dated_snapshots(snapshots), _KEY_COLUMNS
        )
        deduplicated = unique.unionByName(
            first_per_group(duplicates, _KEY_COLUMNS, _SNAPSHOT_DEDUP_ORDER)
        ).selectExpr(
            *SNAPSHOT_COLUMNS,
            "timestamp(NULL) AS received_at",
            "bigint(NULL) AS delivery_id",
            "true AS archived",
        )
        self.table.replace(_with_week(deduplicated))

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert full rows in a single commit, rewriting only the affected week partitions."""
        incoming = _with_week(steps.filter_dated_snapshots(deliveries)).withColumn(
            "archived", lit(False)
        )
        combined = self.table.read(only=self.table.partitions_of(incoming)).unionByName(
            incoming
        )
        unique, duplicates = split_duplicate_keys(combined.drop("week"), _KEY_COLUMNS)
        update_columns = [*_VALUE_COLUMNS, "received_at", "delivery_id"]
        merged = (
            duplicates.groupBy(*_KEY_COLUMNS)
            .agg(
                F.min(
                    build_sort_struct(combined, _LATEST_DELIVERY_ORDER, update_columns)
                ).alias("last"),
                expr("any(archived) AS archived"),
            )
            .selectExpr(
                *_KEY_COLUMNS,
                *(f"last.{column}" for column in update_columns),
                "archived",
            )
        )
        self.table.add(_with_week(unique.select(*merged.columns).union(merged)))

    def read(self) -> DataFrame:
        """Return the snapshots with their merge `outcome` and source delivery id."""
        return self.table.read().selectExpr(
            *SNAPSHOT_COLUMNS,
            """CASE WHEN delivery_id IS NULL THEN 'kept'
                    WHEN archived THEN 'updated'
                    ELSE 'inserted' END AS outcome""",
            "delivery_id",
        )


def _with_week(df: DataFrame) -> DataFrame:
    return df.withColumn("week", week_start("trending_date"))


def run_one_snapshot_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive on its natural key (video and date)."""
    return one_snapshot_per_day(read_snapshots(spark, data_dir))


def run_upsert_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archive if it isn't stored yet, upsert the feed, and return the table."""
    archive = KeyedArchive(
        spark, output_dir or generate_unique_path(spark, "keyed-archive")
    )
    if not archive.table.commits():
        archive.load(read_snapshots(spark, data_dir))
    archive.merge(read_feed(spark, data_dir))
    return archive.read()
