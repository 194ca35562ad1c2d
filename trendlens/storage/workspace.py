"""Intermediate data, kept in the shared folder that the cluster names in `spark.checkpoint.dir`.

What is stored there outlives any executor.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trendlens.storage.filesystem import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = f"file:{tempfile.mkdtemp(prefix='trendlens-')}"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def generate_unique_path(spark: SparkSession, purpose: str) -> str:
    """A path in the shared folder that nothing has used yet."""
    return Folder(
        spark, f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    ).uri


def create_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path in a new directory that is deleted when the application exits."""
    folder = Folder(spark, generate_unique_path(spark, purpose))
    folder.create_temporary()
    return f"{folder.uri}/data"


@contextmanager
def temporary_location(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory that is deleted recursively when the context exits."""
    with Folder(spark, generate_unique_path(spark, purpose)).while_needed() as folder:
        yield folder.uri


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to reliable storage, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Like `checkpoint`, but write Parquet for column pruning and accurate size statistics."""
    path = create_temp_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_bucketed(rows: DataFrame, keys: list[str], purpose: str) -> DataFrame:
    """Like `store`, but bucket by `keys` so that later joins on them don't shuffle this side."""
    spark = rows.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Bucketing metadata requires a catalog entry, which can be dropped once the table is resolved.
    table_name = f"trendlens_{uuid.uuid4().hex}"
    writer = rows.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    writer.saveAsTable(
        table_name, format="parquet", path=create_temp_path(spark, purpose)
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
