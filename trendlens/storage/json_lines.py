"""JSON Lines reader and writer with lossless round trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendlens.storage.filesystem import SUCCESS_MARKER_OPTIONS

# Gzip is not splittable, so cap the records per file to allow parallel reads.
_LINES_PER_GZIP_FILE = 250_000


def write_json_lines(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    omit_nulls: bool = False,
    gzip: bool = False,
) -> None:
    """Write a DataFrame to a new folder as JSON Lines; fail if the folder exists.

    Dates are written as yyyy-MM-dd and timestamps in UTC. Nulls are kept unless `omit_nulls`.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if gzip:
        writer = writer.options(
            compression="gzip", maxRecordsPerFile=_LINES_PER_GZIP_FILE
        )
    writer.options(
        timeZone="UTC", ignoreNullFields=omit_nulls, **SUCCESS_MARKER_OPTIONS
    ).json(path)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines with an explicit schema. Malformed records fail instead of becoming nulls."""
    return spark.read.schema(schema).options(timeZone="UTC", mode="FAILFAST").json(path)


def export_json_lines(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), gzip: bool = True
) -> DataFrame:
    """Write a DataFrame to a new folder and return the data read back from it."""
    write_json_lines(df, path, partition_by, gzip=gzip)
    return read_json_lines(df.sparkSession, path, df.schema).selectExpr(*df.columns)
