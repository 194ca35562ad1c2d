"""Base class and helpers for starting, stopping and resuming streaming jobs.

A job stores its checkpoint and tables under one path. Each micro-batch is committed under its
batch ID, so retries are idempotent: a batch that is rerun after a restart performs only the
missing writes.

The jobs set no watermark, because snapshots can arrive arbitrarily late and deliveries can be
resent at any time. State is therefore unbounded and kept on disk, in RocksDB or the job's tables.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendlens.concurrency import run_concurrently
from trendlens.sources.feed import read_feed_stream
from trendlens.storage.filesystem import Folder
from trendlens.storage.versioned import VersionedTable
from trendlens.storage.workspace import is_local

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Upload only each batch's state changes.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A streaming query and the output tables it maintains.

    The job runs in an isolated session, so its configuration doesn't affect the caller's queries.
    """

    output_mode = "update"
    # Columns to select from the input stream.
    columns: Sequence[str] = ("*",)

    def __init__(self, spark: SparkSession, path: str):
        self.spark = _create_isolated_session(spark)
        self.path = path

    def watch(self, inbox: str, files_per_batch: int | None = None) -> DataFrame:
        """Open a file stream on the `inbox` directory in the job's session."""
        return read_feed_stream(self.spark, inbox, files_per_batch=files_per_batch)

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Transform the raw input stream into a stream of new or updated rows."""

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of changes to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's stored output."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists.

        If `every` is a trigger interval such as "5 minutes", the query keeps running. Otherwise
        it processes all available data and stops.
        """
        job_dir = Folder(self.spark, self.path)
        if job_dir.glob("*/commit=*") and not job_dir.child("checkpoint").exists():
            # Batch IDs would restart at 0, and the tables would skip them as already committed.
            raise FileNotFoundError(
                f"{self.path} has tables but no checkpoint to resume from"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.changes(stream_df.selectExpr(*self.columns))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.commit)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data and block until it is committed."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def commit_batch(table: VersionedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Add a batch to `table`, evaluating it exactly once. Read it back with `table.read_added`."""
    if not table.add(batch_df, batch_id):
        # Force evaluation: Spark only commits a batch's state if the batch is computed.
        batch_df.write.format("noop").mode("append").save()


def distribute(
    batch_df: DataFrame,
    batch_id: int,
    outputs: Mapping[VersionedTable, Callable[[DataFrame], DataFrame]],
) -> None:
    """Cache a batch and fan it out to the tables in `outputs`, applying each one's transform."""
    batch_df.persist().count()
    try:
        writes = [
            partial(table.add, func(batch_df), batch_id)
            for table, func in outputs.items()
        ]
        run_concurrently(batch_df.sparkSession, writes)
    finally:
        batch_df.unpersist()


def _create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's configuration and streaming defaults for unset keys."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    # Spark would otherwise launch one listing task per file in a batch.
    defaults = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        defaults |= _ROCKSDB_SETTINGS
    if is_local(spark):
        # Each partition opens its own state store; the default 200 are too many for one process.
        defaults["spark.sql.shuffle.partitions"] = parallelism
    session = spark.newSession()
    for key, value in (
        defaults | spark.conf.getAll
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
