"""Versioned Parquet tables built from immutable commits, so a failed write cannot corrupt them.

Each write goes to a new directory `commit=<number>-<kind>-<attempt>` and becomes visible once
Spark writes the success marker. Nothing is renamed or overwritten, which is safe on object stores
and for concurrent readers. A table supports one writer at a time. Writes are idempotent when the
writer supplies its own commit numbers, such as streaming batch IDs.
"""

import uuid
from collections.abc import Collection, Sequence
from datetime import date
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, rank

from trendlens.functions.calendar import week_start
from trendlens.operators.joins import join_null_safe
from trendlens.storage.filesystem import SUCCESS_MARKER_OPTIONS, Folder


class Commit(NamedTuple):
    number: int
    # A full commit contains the whole table, so readers can skip earlier commits.
    full: bool
    folder: str


class VersionedTable:
    """A versioned table that supports appends and full overwrites."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        # Completed commits are immutable, so their success markers are only checked once.
        self._seen_finished: set[str] = set()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version of the table, or the version prior to commit number `before`."""
        return self._scan([commit.folder for commit in self.commits(before)]).drop(
            "commit"
        )

    def read_added(self, commit_number: int) -> DataFrame:
        """Read the rows appended by the given commit."""
        folders = [
            c.folder
            for c in self._finished()
            if c.number == commit_number and not c.full
        ]
        return self._scan(folders[-1:]).drop("commit")

    def add(self, df: DataFrame, commit_number: int | None = None) -> bool:
        """Append `df`. Return False without evaluating it if the commit number already exists."""
        return self._commit(df, commit_number, full=False)

    def replace(self, df: DataFrame, commit_number: int | None = None) -> bool:
        """Overwrite the table with `df`. Like `add`, skip a commit number that already exists."""
        return self._commit(df, commit_number, full=True)

    def commits(self, before: int | None = None) -> list[Commit]:
        """Return the table's active commits, oldest first."""
        visible = (c for c in self._finished() if before is None or c.number < before)
        commits = list({commit.number: commit for commit in visible}.values())
        start = max(
            (index for index, commit in enumerate(commits) if commit.full), default=0
        )
        return commits[start:]

    def superseded(self) -> list[str]:
        """List commit directories, complete or not, unneeded for reads or retrying the last write.

        The table never deletes data; use this list to enforce retention externally.
        """
        last_number = max((commit.number for commit in self._finished()), default=0)
        retained = {commit.number for commit in self.commits(before=last_number)}
        commits = map(_parse_commit, Folder(self.spark, self.path).glob("commit=*"))
        obsolete = (
            c for c in commits if c.number < last_number and c.number not in retained
        )
        return [f"{self.path}/{commit.folder}" for commit in obsolete]

    def _finished(self) -> list[Commit]:
        root = Folder(self.spark, self.path)
        self._seen_finished = {
            folder
            for folder in root.glob("commit=*")
            if folder in self._seen_finished or root.child(folder).is_finished()
        }
        return sorted(map(_parse_commit, self._seen_finished))

    def _commit(self, df: DataFrame, commit_number: int | None, full: bool) -> bool:
        existing_numbers = {commit.number for commit in self._finished()}
        if commit_number in existing_numbers:
            return False
        if commit_number is None:
            commit_number = max(existing_numbers, default=-1) + 1
        self._write(df, self._new_folder(commit_number, full))
        return True

    def _new_folder(self, commit_number: int, full: bool) -> str:
        kind = "full" if full else "part"
        return f"{self.path}/commit={commit_number:010d}-{kind}-{uuid.uuid4().hex[:8]}"

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(folder)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, commit string")
        if not folders:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.path).parquet(
            *(f"{self.path}/{f}" for f in folders)
        )


class DatePartitionedTable(VersionedTable):
    """A date-partitioned table in which `add` performs a dynamic partition overwrite.

    Files are sorted by `sort_by`, so filters on those columns can skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str,
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.partition_by = partition_by
        self.sort_by = sort_by

    def read(
        self, before: int | None = None, only: Collection[date] | None = None
    ) -> DataFrame:
        """Read the latest version of each partition, optionally limited to the dates in `only`."""
        root = Folder(self.spark, self.path)
        latest_by_date = {
            date.fromisoformat(folder.rsplit("=", 1)[1]): folder
            for commit in self.commits(before)
            for folder in root.glob(f"{commit.folder}/{self.partition_by}=*")
        }
        folders = [
            folder
            for day, folder in latest_by_date.items()
            if only is None or day in only
        ]
        return self._scan(folders).drop("commit")

    def partitions_of(self, df: DataFrame) -> set[date]:
        """Collect the distinct partition values in `df`. Dates keep the cardinality low."""
        return {row[0] for row in df.select(self.partition_by).distinct().collect()}

    def _write(self, df: DataFrame, folder: str) -> None:
        if self.sort_by:
            # Pre-sorting clusters similar rows, which greatly improves shuffle compression.
            # The always-true filter stops Spark from optimizing away a sort before a shuffle.
            df = df.sortWithinPartitions(*self.sort_by).filter(
                "spark_partition_id() >= 0"
            )
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        # Rebalance by week so that similar rows from adjacent days are compressed together.
        with_week_df = df.withColumn("_week", week_start(self.partition_by))
        rebalanced_df = with_week_df.hint("rebalance", "_week").drop("_week")
        sorted_df = rebalanced_df.sortWithinPartitions(self.partition_by, *self.sort_by)
        writer = sorted_df.write.partitionBy(self.partition_by).option(
            "compression", "zstd"
        )
        writer.options(**SUCCESS_MARKER_OPTIONS).parquet(folder)


class PartitionedLog(VersionedTable):
    """An append-only table with partition pruning and per-partition compaction.

    `partition` is a SQL expression that maps each row to a low-cardinality integer. A partition
    spanning more than `max_commits` commits is compacted into a full commit, which supersedes
    only the partitions it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str = "0",
        max_commits: int = 24,
    ):
        super().__init__(spark, path, schema)
        self.partition = partition
        self.max_commits = max_commits
        self._partitions_in = cache(self._list_partitions)

    def read(
        self, before: int | None = None, only: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally limited to the partitions in `only`."""
        return self._current(self._scan_partitions(before, only))

    def partitions_of(self, df: DataFrame) -> set[int]:
        return {row[0] for row in df.selectExpr(self.partition).distinct().collect()}

    def add(self, df: DataFrame, commit_number: int | None = None) -> bool:
        committed = super().add(df, commit_number)
        partition_commits = self._holders(None)
        to_compact = {
            p for p in partition_commits if len(partition_commits[p]) > self.max_commits
        }
        if to_compact:
            folder = self._new_folder(self._finished()[-1].number, full=True)
            self._write(self.read(only=to_compact), folder)
        return committed

    def replace(self, df: DataFrame, commit_number: int | None = None) -> bool:
        raise TypeError("a partitioned log can only be added to")

    def commits(self, before: int | None = None) -> list[Commit]:
        return sorted(
            {commit for commits in self._holders(before).values() for commit in commits}
        )

    def _current(self, stored_df: DataFrame) -> DataFrame:
        """Return the current rows from `stored_df`, which includes the `commit` column."""
        return stored_df.drop("commit")

    def _holders(self, before: int | None) -> dict[int, list[Commit]]:
        """Map each partition to its active commits, oldest first."""
        commits: dict[int, list[Commit]] = {}
        for commit in self._finished():
            if before is None or commit.number < before:
                for part in self._partitions_in(commit):
                    commits[part] = (
                        [commit] if commit.full else [*commits.get(part, []), commit]
                    )
        return commits

    def _list_partitions(self, commit: Commit) -> list[int]:
        folders = Folder(self.spark, f"{self.path}/{commit.folder}").glob("part=*")
        return [int(folder.removeprefix("part=")) for folder in folders]

    def _scan_partitions(
        self, before: int | None, only: Collection[int] | None
    ) -> DataFrame:
        commits = self._holders(before)
        partitions = commits.keys() if only is None else commits.keys() & only
        return self._scan(
            [f"{c.folder}/part={part}" for part in partitions for c in commits[part]]
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return super()._scan(folders).drop("part")

    def _write(self, df: DataFrame, folder: str) -> None:
        rebalanced_df = df.withColumn("part", expr(self.partition)).hint(
            "rebalance", "part"
        )
        rebalanced_df.write.partitionBy("part").options(
            **SUCCESS_MARKER_OPTIONS
        ).parquet(folder)


class KeyedTable(PartitionedLog):
    """A merge-on-read table in which `add` upserts, replacing all earlier rows with the same key.

    Each commit stores only its own rows, and reads select the latest version of each key. A key
    must therefore always map to the same partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], **layout
    ):
        super().__init__(spark, path, schema, **layout)
        self.keys = list(keys)

    def read(
        self,
        before: int | None = None,
        only: Collection[int] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the latest rows for each key, optionally limited to the keys in `matching`."""
        if matching is None or not self.commits(before):
            return super().read(before, only)
        stored_df = self._scan_partitions(before, self.partitions_of(matching))
        keys_df = matching.selectExpr(*self.keys).distinct()
        return self._current(join_null_safe(stored_df, keys_df, self.keys, "left_semi"))

    def _current(self, stored_df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(desc("commit"))
        ranked_df = stored_df.withColumn("_age", rank().over(newest_first))
        return ranked_df.filter("_age = 1").drop("commit", "_age")


def _parse_commit(folder: str) -> Commit:
    number, kind, _attempt = folder.removeprefix("commit=").split("-")
    return Commit(int(number), kind == "full", folder)
