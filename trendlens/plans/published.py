"""Schemas and readers for published reports, plus summaries for sanity-checking a run."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trendlens.functions.calendar import utc_date
from trendlens.operators.nesting import PAGE_COLUMN
from trendlens.plans import catalog
from trendlens.plans.catalog import Report
from trendlens.storage.json_lines import read_json_lines

# Entry schema for each report. Downstream consumers depend on the field names, order and types.
ENTRY_SCHEMAS = {
    catalog.LONGEST_TRENDING: """
        video_id string, title string, description string,
        latest_views bigint, latest_likes bigint, latest_dislikes bigint,
        trending_days array<struct<date date, likes bigint, dislikes bigint, views bigint>>""",
    catalog.WEEKLY_TOP_CATEGORY: """
        start_date date, end_date date, category_id string, category_name string,
        number_of_videos bigint, total_views bigint, video_ids array<string>""",
    catalog.PERIOD_TOP_TAGS: """
        start_date timestamp, end_date timestamp,
        tags array<struct<tag string, number_of_videos bigint, video_ids array<string>>>""",
    catalog.CHANNELS_BY_VIEWS: """
        channel_name string, start_date date, end_date date, total_views bigint,
        videos_views array<struct<video_id string, views bigint>>""",
    catalog.CHANNELS_BY_DAYS: """
        channel_name string, total_trending_days bigint,
        videos_days array<struct<video_id string, video_title string, trending_days bigint>>""",
    catalog.CATEGORY_BEST_RATIO: """
        category_id string, category_name string,
        videos array<struct<
            video_id string, video_title string, ratio_likes_dislikes double, views bigint>>""",
}


class _SummarySpec(NamedTuple):
    label: str
    amount: str
    children: str


def _array_sum_sql(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0L, (total, value) -> total + value)"


_SUMMARY_SPECS = {
    catalog.LONGEST_TRENDING: _SummarySpec("video_id", "latest_views", "trending_days"),
    catalog.WEEKLY_TOP_CATEGORY: _SummarySpec("start_date", "total_views", "video_ids"),
    catalog.PERIOD_TOP_TAGS: _SummarySpec(
        "start_date", _array_sum_sql("tags.number_of_videos"), "tags"
    ),
    catalog.CHANNELS_BY_VIEWS: _SummarySpec(
        "channel_name", "total_views", "videos_views"
    ),
    catalog.CHANNELS_BY_DAYS: _SummarySpec(
        "channel_name", "total_trending_days", "videos_days"
    ),
    catalog.CATEGORY_BEST_RATIO: _SummarySpec(
        "category_id", _array_sum_sql("videos.views"), "videos"
    ),
}


def read_document(spark: SparkSession, report: Report, output_dir: str) -> DataFrame:
    """Read a single-document report and explode it into entries with a 1-based position."""
    schema = f"{report.array_name} array<struct<{ENTRY_SCHEMAS[report]}>>"
    return (
        read_json_lines(spark, report.folder(output_dir), schema)
        .selectExpr(f"posexplode({report.array_name}) AS (index, entry)")
        .selectExpr("index + 1L AS position", "entry.*")
    )


def read_entries(spark: SparkSession, report: Report, output_dir: str) -> DataFrame:
    """Read a report that was published with one entry per line."""
    position_ddl = "" if report.group_by else "position bigint,"
    return read_json_lines(
        spark, report.folder(output_dir), position_ddl + ENTRY_SCHEMAS[report]
    )


def digest(report: Report, entries_df: DataFrame) -> DataFrame:
    """Add the summary columns `report`, `label`, `amount` and `children` to each entry.

    They hold the report name and the entry's identifier, primary metric and nested array size.
    """
    label_column, amount_expr, array_column = _SUMMARY_SPECS[report]
    return entries_df.withColumns(
        {column: utc_date(column) for column in report.instants}
    ).selectExpr(
        "*",
        f"'{report.name}' AS report",
        f"string({label_column}) AS label",
        f"{amount_expr} AS amount",
        f"bigint(size({array_column})) AS children",
    )


def summarize_documents(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one summary row per entry across the six published documents."""
    summary_dfs = (
        digest(report, read_document(spark, report, output_dir)).selectExpr(
            "report", "position", "label", "amount", "children"
        )
        for report in catalog.REPORTS
    )
    return reduce(DataFrame.union, summary_dfs)


def read_pages(spark: SparkSession, report: Report, output_dir: str) -> DataFrame:
    """Read a paginated report's rows, defaulting to page 1 if it has no array to paginate."""
    schema = report.to_rows(read_entries(spark, report, output_dir)).schema.add(
        PAGE_COLUMN, "long"
    )
    return read_json_lines(spark, report.folder(output_dir), schema).fillna(
        {PAGE_COLUMN: 1}
    )


def summarize_pages(spark: SparkSession, output_dir: str) -> DataFrame:
    """Summarize each row of the six paginated reports: report, section, position, page and items.

    `section` is the period or category that a report ranks within, or null if it is ungrouped.
    """
    summary_dfs = []
    for report in catalog.REPORTS:
        pages_df = read_pages(spark, report, output_dir)
        size_exprs = (
            f"size({column})"
            for column, dtype in pages_df.dtypes
            if dtype.startswith("array")
        )
        summary_dfs.append(
            pages_df.selectExpr(
                f"'{report.name}' AS report",
                f"string({next(iter(report.group_by), 'NULL')}) AS section",
                "position",
                PAGE_COLUMN,
                f"bigint({next(size_exprs, 1)}) AS items",
            )
        )
    return reduce(DataFrame.union, summary_dfs)
