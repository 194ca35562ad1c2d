"""Report definitions: the name, transformation and output nesting of each published report."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trendlens.functions.calendar import utc_date, utc_midnight
from trendlens.functions.ordering import asc
from trendlens.operators.nesting import RecordList, nest, to_document
from trendlens.plans import reports


@dataclass(frozen=True)
class Inputs:
    """Input DataFrames and options for a report. `page_size` splits large arrays across rows."""

    snapshots: DataFrame
    categories: DataFrame
    page_size: int | None = None
    # Whether to omit null fields from the published JSON.
    omit_nulls: bool = False


@dataclass(frozen=True)
class Report:
    """A report definition, with conversions between ranked rows, nested entries and a document.

    Most reports have one entry per row. A report that ranks within groups has one entry per
    `group_by` key, with the group's rows nested in the array column named by `group_list`.
    """

    name: str
    array_name: str
    compute: Callable[[Inputs], DataFrame]
    group_by: tuple[str, ...] = ()
    group_list: str = ""
    # Date columns that are published as timestamps at midnight UTC.
    instants: tuple[str, ...] = ()

    def folder(self, output_dir: str) -> str:
        return f"{output_dir}/{self.name}.json"

    def to_entries(self, rows_df: DataFrame) -> DataFrame:
        if not self.group_by:
            return rows_df
        fields = [
            column
            for column in rows_df.columns
            if column not in (*self.group_by, "position")
        ]
        entries_df = nest(
            rows_df, self.group_by, RecordList(self.group_list, fields, asc("position"))
        )
        return entries_df.withColumns(
            {column: utc_midnight(column) for column in self.instants}
        )

    def to_rows(self, entries_df: DataFrame) -> DataFrame:
        """Flatten nested entries into ranked rows. This is the inverse of `to_entries`."""
        if not self.group_by:
            return entries_df
        return (
            entries_df.withColumns(
                {column: utc_date(column) for column in self.instants}
            )
            .selectExpr(
                *self.group_by, f"posexplode({self.group_list}) AS (index, item)"
            )
            .selectExpr(*self.group_by, "index + 1L AS position", "item.*")
        )

    def to_document(self, rows_df: DataFrame) -> DataFrame:
        """Collect all entries into one array in a single row; array order replaces `position`."""
        entries_df = self.to_entries(rows_df)
        fields = [column for column in entries_df.columns if column != "position"]
        sort_keys = asc(*self.group_by) or asc("position")
        return to_document(entries_df, RecordList(self.array_name, fields, sort_keys))


# Downstream consumers depend on these directory and array names.
LONGEST_TRENDING = Report(
    "top_trending_videos",
    "videos",
    lambda inputs: reports.longest_trending(
        inputs.snapshots, page_size=inputs.page_size
    ),
)
WEEKLY_TOP_CATEGORY = Report(
    "most_popular_categories",
    "weeks",
    lambda inputs: reports.weekly_top_category(
        inputs.snapshots, inputs.categories, inputs.page_size
    ),
)
PERIOD_TOP_TAGS = Report(
    "most_used_tags",
    "months",
    lambda inputs: reports.period_top_tags(
        inputs.snapshots, page_size=inputs.page_size
    ),
    group_by=("start_date", "end_date"),
    group_list="tags",
    instants=("start_date", "end_date"),
)
CHANNELS_BY_VIEWS = Report(
    "top_channels_by_number_of_views",
    "channels",
    lambda inputs: reports.channels_by_views(
        inputs.snapshots, page_size=inputs.page_size
    ),
)
CHANNELS_BY_DAYS = Report(
    "top_channels_by_trending_days",
    "channels",
    lambda inputs: reports.channels_by_days(
        inputs.snapshots, page_size=inputs.page_size
    ),
)
CATEGORY_BEST_RATIO = Report(
    "top_category_videos_by_ratio_likes_dislikes",
    "categories",
    lambda inputs: reports.category_best_ratio(inputs.snapshots, inputs.categories),
    group_by=("category_id", "category_name"),
    group_list="videos",
)

REPORTS = (
    LONGEST_TRENDING,
    WEEKLY_TOP_CATEGORY,
    PERIOD_TOP_TAGS,
    CHANNELS_BY_VIEWS,
    CHANNELS_BY_DAYS,
    CATEGORY_BEST_RATIO,
)
