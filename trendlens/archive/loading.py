"""Parse and validate raw snapshots once, so downstream jobs avoid reparsing and full scans."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trendlens.concurrency import run_concurrently
from trendlens.sources.snapshots import (
    RAW_SCHEMA,
    SNAPSHOT_COLUMNS,
    TYPED_SCHEMA,
    parse_snapshots_bulk,
    parse_snapshots,
)
from trendlens.sources.tables import read_table
from trendlens.storage.versioned import DatePartitionedTable, VersionedTable
from trendlens.storage.workspace import generate_unique_path

# Conditions a typed snapshot must satisfy. The first failing rule's name is the reject reason.
_VALIDATION_RULES = {
    "no_video_id": "video_id != ''",
    "bad_date": "trending_date IS NOT NULL",
    "bad_counter": "views IS NOT NULL AND likes IS NOT NULL AND dislikes IS NOT NULL",
    "negative_counter": "views >= 0 AND likes >= 0 AND dislikes >= 0",
}


class TypedSnapshots:
    """A date-partitioned table of valid, typed snapshots and a quarantine table of raw rejects."""

    def __init__(self, spark: SparkSession, path: str):
        self.accepted = DatePartitionedTable(
            spark,
            f"{path}/accepted",
            TYPED_SCHEMA,
            "trending_date",
            sort_by=["video_id"],
        )
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", f"{RAW_SCHEMA}, reject_reason string"
        )

    def load(self, raw: DataFrame) -> None:
        """Overwrite both tables, routing each raw row to exactly one of them."""
        when_clauses = (
            f"WHEN ({rule}) IS NOT TRUE THEN '{name}'"
            for name, rule in _VALIDATION_RULES.items()
        )
        validated = parse_snapshots_bulk(
            raw.selectExpr("*", "struct(*) AS raw")
        ).selectExpr("*", f"CASE {' '.join(when_clauses)} END AS reject_reason")
        accepted = validated.filter("reject_reason IS NULL").selectExpr(
            *SNAPSHOT_COLUMNS
        )
        rejected = validated.filter("reject_reason IS NOT NULL").selectExpr(
            "raw.*", "reject_reason"
        )
        run_concurrently(
            raw.sparkSession,
            [
                partial(self.accepted.replace, accepted),
                partial(self.quarantine.replace, rejected),
            ],
        )

    def read(self) -> DataFrame:
        """Return typed rows from both tables. `reject_reason` is null for accepted rows."""
        rejected = parse_snapshots(self.quarantine.read())
        return rejected.unionByName(self.accepted.read(), allowMissingColumns=True)


def run_load_typed_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw archive and return both accepted and quarantined rows."""
    typed_snapshots = TypedSnapshots(
        spark, output_dir or generate_unique_path(spark, "typed-snapshots")
    )
    typed_snapshots.load(read_table(spark, data_dir, "trending_snapshots"))
    return typed_snapshots.read()
