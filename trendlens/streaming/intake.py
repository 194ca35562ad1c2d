"""Streaming ingestion: load CSV exports, route feed deliveries and monitor feed health."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr, isnotnull, window

from trendlens.functions.calendar import utc_date
from trendlens.functions.parsing import parse_counter, parse_date
from trendlens.sources.feed import FEED_SCHEMA
from trendlens.sources.raw_files import escape_glob_path
from trendlens.sources.snapshot_csv import (
    BLOCK_BYTES,
    read_snapshot_csv,
    stream_export_paths,
)
from trendlens.sources.snapshots import RAW_SCHEMA, TYPED_SCHEMA, parse_snapshots
from trendlens.storage.versioned import KeyedTable, VersionedTable
from trendlens.streaming.live_job import StreamingJob, distribute, commit_batch

# Bounded because each batch's file paths are collected to the driver.
_MAX_FILES_PER_BATCH = 100_000


class CsvIngest(StreamingJob):
    """Appends incoming CSV exports to a typed table, processing each file exactly once.

    Records without a video ID or a parsable date are quarantined in raw form. The stream only
    supplies file paths; the batch reader loads the files and splits large ones across tasks.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES):
        super().__init__(spark, path)
        self.block_bytes = block_bytes
        self.table = VersionedTable(
            self.spark, f"{path}/snapshots", f"file_name string, {TYPED_SCHEMA}"
        )
        self.quarantine = VersionedTable(
            self.spark, f"{path}/quarantine", f"file_name string, {RAW_SCHEMA}"
        )

    def watch(self, inbox: str, files_per_batch: int | None = None) -> DataFrame:
        return stream_export_paths(
            self.spark, inbox, files_per_batch or _MAX_FILES_PER_BATCH
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate paths: Spark lists files repeatedly if their names contain glob characters.
        paths = sorted({escape_glob_path(file.path) for file in batch_df.collect()})
        is_valid = isnotnull("video_id") & parse_date("trending_date").isNotNull()
        raw_df = read_snapshot_csv(self.spark, paths, self.block_bytes)

        def filter_and_rebalance(df: DataFrame, condition: str) -> DataFrame:
            # Rebalance to avoid writing one small file per small export.
            return df.filter(condition).drop("usable").hint("rebalance")

        outputs = {
            self.table: lambda df: parse_snapshots(filter_and_rebalance(df, "usable")),
            self.quarantine: lambda df: filter_and_rebalance(df, "NOT usable"),
        }
        distribute(raw_df.withColumn("usable", is_valid), batch_id, outputs)

    def read(self) -> DataFrame:
        return self.table.read()


def _validate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Add `lag_days` (from trending date to receipt) and a `valid` flag to raw deliveries."""
    day = parse_date("trending_date")
    return deliveries_df.withColumns(
        {
            "lag_days": datediff(utc_date("received_at"), day).cast("long"),
            "valid": isnotnull("video_id")
            & day.isNotNull()
            & parse_counter("views").isNotNull(),
        }
    )


class DeliveryRouter(StreamingJob):
    """Deduplicates deliveries and routes each to the 'on_time', 'late' or 'invalid' table.

    Deliveries without a video ID, or without a parsable date or view count, are invalid and are
    stored in raw form.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str, max_lag_days: int = 2):
        super().__init__(spark, path)
        self.max_lag_days = max_lag_days
        schema = f"delivery_id bigint, received_at timestamp, {TYPED_SCHEMA}, lag_days bigint"
        self.on_time = VersionedTable(self.spark, f"{path}/on_time", schema)
        self.late = VersionedTable(self.spark, f"{path}/late", schema)
        raw_schema = f"{FEED_SCHEMA}, lag_days bigint"
        self.invalid = VersionedTable(self.spark, f"{path}/invalid", raw_schema)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return _validate_deliveries(stream_df.dropDuplicates(["delivery_id"]))

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        def parse_valid_deliveries(df: DataFrame) -> DataFrame:
            return parse_snapshots(df.filter("valid").drop("valid"))

        is_late = col("lag_days") > self.max_lag_days
        outputs = {
            self.on_time: lambda df: parse_valid_deliveries(df).filter(~is_late),
            self.late: lambda df: parse_valid_deliveries(df).filter(is_late),
            self.invalid: lambda df: df.filter("NOT valid").drop("valid"),
        }
        distribute(batch_df, batch_id, outputs)

    def read(self) -> DataFrame:
        """Return all deliveries, each labelled with its `route`."""
        routes = {
            "on_time": self.on_time.read(),
            "late": self.late.read(),
            "invalid": parse_snapshots(self.invalid.read()),
        }
        columns = [
            "delivery_id",
            "received_at",
            "video_id",
            "trending_date",
            "views",
            "lag_days",
        ]
        return reduce(
            DataFrame.union,
            (
                df.selectExpr(*columns, f"'{route}' AS route")
                for route, df in routes.items()
            ),
        )


class FeedHealthMonitor(StreamingJob):
    """Tracks feed volume, duplicates, invalid deliveries and lag per sliding window."""

    columns = ("delivery_id", "received_at", "video_id", "trending_date", "views")

    _SCHEMA = """
        window_start timestamp, window_end timestamp, rows_received bigint, deliveries bigint,
        resent_rows bigint, invalid_deliveries bigint, max_lag_days bigint"""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, path)
        self.length = length
        self.slide = slide
        self.table = KeyedTable(
            self.spark, f"{path}/windows", self._SCHEMA, ["window_start"]
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        df = _validate_deliveries(stream_df).selectExpr(
            "delivery_id", "received_at", "lag_days", "valid"
        )
        # Streaming doesn't support count distinct, so union in a flagged, deduplicated copy.
        flagged_df = df.selectExpr("*", "false AS is_first").union(
            df.dropDuplicates(["delivery_id"]).selectExpr("*", "true AS is_first")
        )
        return (
            flagged_df.groupBy(window("received_at", self.length, self.slide))
            .agg(
                expr("count_if(NOT is_first) AS rows_received"),
                expr("count_if(is_first) AS deliveries"),
                expr("count_if(is_first AND NOT valid) AS invalid_deliveries"),
                expr("max(lag_days) AS max_lag_days"),
            )
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "rows_received",
                "deliveries",
                "rows_received - deliveries AS resent_rows",
                "invalid_deliveries",
                "max_lag_days",
            )
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_batch(self.table, batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
