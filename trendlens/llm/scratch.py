"""Scratch storage for intermediate corpus tables too large to keep until the application ends.

Tables are written to the cluster's shared storage, so losing an executor only requires recomputing
the current step.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from trendlens.storage.workspace import create_temp_path, temporary_location

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Writes intermediate tables to a dedicated directory."""

    def __init__(self, directory: str):
        self._paths = (f"{directory}/{index}" for index in count())

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows and truncate their lineage. Valid until the scratch space closes."""
        return write_and_reread(rows, next(self._paths))


@contextmanager
def scratch_space(spark: SparkSession, purpose: str) -> Iterator[Scratch]:
    """Yield a scratch space whose tables are deleted on exit."""
    with temporary_location(spark, purpose) as directory:
        yield Scratch(directory)


def keep(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a result that must outlive the scratch tables it is derived from."""
    return write_and_reread(rows, create_temp_path(rows.sparkSession, purpose))


def write_and_reread(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows to a new Parquet table and read it back."""
    with _eager_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a write finishes, not at a later garbage collection.

    Does nothing if the session already sets this option explicitly.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)
