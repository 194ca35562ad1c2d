"""Jobs that publish each report as JSON to its own `<report>.json` directory.

Published reports are never overwritten, and all reports in an output directory share one format.
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import replace
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trendlens.concurrency import run_concurrently
from trendlens.plans.catalog import REPORTS, Inputs, Report
from trendlens.sources.categories import read_category_file
from trendlens.sources.csv_text import Escape
from trendlens.sources.snapshot_csv import read_snapshot_csv
from trendlens.sources.snapshots import parse_snapshots
from trendlens.storage.filesystem import Folder
from trendlens.storage.json_lines import write_json_lines
from trendlens.storage.workspace import store

UNFINISHED_FOLDER = "_unfinished"
FORMAT_FOLDER = "_format"

_log = logging.getLogger(__name__)


class Layout(Enum):
    """Granularity of each JSON line in a published report, from coarsest to finest."""

    # The whole report. A single task builds it, so it must stay well below 2 GB.
    DOCUMENT = "document"
    # One entry: a video, week, period, channel or category.
    ENTRIES = "entries"
    # One ranked row. With a page size, line size stays bounded as the data grows.
    ROWS = "rows"


def apply_layout(report: Report, inputs: Inputs, layout: Layout) -> DataFrame:
    """Compute a report in the given layout, returning one row per output line."""
    _validate_paging_layout(layout, inputs.page_size)
    rows_df = report.compute(inputs)
    if layout is Layout.DOCUMENT:
        return report.to_document(rows_df)
    return report.to_entries(rows_df) if layout is Layout.ENTRIES else rows_df


def publish_report(
    report: Report, inputs: Inputs, output_dir: str, layout: Layout
) -> None:
    """Compute and write one report; fail if its directory already exists."""
    require_unpublished(inputs.snapshots.sparkSession, output_dir, [report])
    _write_format_marker(inputs, output_dir, layout)
    output_df = apply_layout(report, inputs, layout)
    write_json_lines(output_df, report.folder(output_dir), omit_nulls=inputs.omit_nulls)
    _log.info("published %s", report.folder(output_dir))


def publish_reports(
    inputs: Inputs,
    output_dir: str,
    layout: Layout = Layout.DOCUMENT,
    reports: Sequence[Report] = REPORTS,
) -> None:
    """Publish the reports concurrently; fail before writing if any report directory exists."""
    spark = inputs.snapshots.sparkSession
    require_unpublished(spark, output_dir, reports)
    run_concurrently(
        spark,
        [
            partial(publish_report, report, inputs, output_dir, layout)
            for report in reports
        ],
    )


def resume_reports(
    inputs: Inputs,
    output_dir: str,
    layout: Layout = Layout.DOCUMENT,
    reports: Sequence[Report] = REPORTS,
) -> list[Report]:
    """Sequentially publish the reports that a previous run didn't complete, and return them.

    Completion is determined solely from the report directories. Partial output is moved to
    `_unfinished`, where it can be inspected without being picked up by downstream consumers.
    Resuming with a different format from the previous run raises ValueError.
    """
    spark = inputs.snapshots.sparkSession
    _write_format_marker(inputs, output_dir, layout)
    published_reports = []
    for report in reports:
        report_dir = Folder(spark, report.folder(output_dir))
        if report_dir.is_finished():
            continue
        if report_dir.exists():
            quarantine_path = (
                f"{output_dir}/{UNFINISHED_FOLDER}/{report.name}-{uuid.uuid4().hex}"
            )
            _log.warning(
                "%s is unfinished; moving it to %s", report_dir.uri, quarantine_path
            )
            report_dir.move_to(Folder(spark, quarantine_path))
        publish_report(report, inputs, output_dir, layout)
        published_reports.append(report)
    return published_reports


def require_unpublished(
    spark: SparkSession, output_dir: str, reports: Sequence[Report]
) -> None:
    """Raise FileExistsError if any report's directory already exists."""
    report_paths = [report.folder(output_dir) for report in reports]
    existing_paths = [path for path in report_paths if Folder(spark, path).exists()]
    if existing_paths:
        raise FileExistsError(f"already published: {', '.join(existing_paths)}")


def read_inputs(
    spark: SparkSession,
    snapshot_csv_path: str,
    category_json_path: str,
    escape: Escape = Escape.DOUBLED,
) -> Inputs:
    """Read report inputs from a snapshot CSV file or directory and a category JSON file.

    The CSV is parsed once and staged as typed Parquet, so each report can use column pruning.
    """
    categories_df = read_category_file(spark, category_json_path)
    snapshots_df = parse_snapshots(
        read_snapshot_csv(spark, snapshot_csv_path, escape=escape)
    )
    return Inputs(
        store(snapshots_df.drop("file_name"), "typed-snapshots"), categories_df
    )


def publish_from_files(
    spark: SparkSession,
    snapshot_csv_path: str,
    category_json_path: str,
    output_dir: str,
    layout: Layout = Layout.DOCUMENT,
    page_size: int | None = None,
    resume: bool = False,
    escape: Escape = Escape.DOUBLED,
    omit_nulls: bool = False,
) -> None:
    """Run the full batch job: publish all six reports from snapshot CSVs and a category JSON file.

    Options and output directories are validated before the CSV is read.
    """
    _resolve_format_marker(spark, output_dir, layout, page_size, omit_nulls)
    if not resume:
        require_unpublished(spark, output_dir, REPORTS)
    elif all(
        Folder(spark, report.folder(output_dir)).is_finished() for report in REPORTS
    ):
        return
    publish_fn = resume_reports if resume else publish_reports
    inputs = read_inputs(spark, snapshot_csv_path, category_json_path, escape)
    publish_fn(
        replace(inputs, page_size=page_size, omit_nulls=omit_nulls), output_dir, layout
    )


def _write_format_marker(inputs: Inputs, output_dir: str, layout: Layout) -> None:
    spark = inputs.snapshots.sparkSession
    _resolve_format_marker(
        spark, output_dir, layout, inputs.page_size, inputs.omit_nulls
    ).create()


def _resolve_format_marker(
    spark: SparkSession,
    output_dir: str,
    layout: Layout,
    page_size: int | None,
    omit_nulls: bool,
) -> Folder:
    """Return the marker directory named after the format; fail if a conflicting marker exists."""
    _validate_paging_layout(layout, page_size)
    requested_format = (
        layout.value
        + f"-in-pages-of-{page_size}" * bool(page_size)
        + "-no-nulls" * omit_nulls
    )
    markers_dir = Folder(spark, f"{output_dir}/{FORMAT_FOLDER}")
    if conflicting_formats := set(markers_dir.glob("*")) - {requested_format}:
        raise ValueError(
            f"{output_dir} was begun in the format '{min(conflicting_formats)}', not '{requested_format}'"
        )
    return markers_dir.child(requested_format)


def _validate_paging_layout(layout: Layout, page_size: int | None) -> None:
    if page_size is not None and layout is not Layout.ROWS:
        raise ValueError("pages can only be published in the layout 'rows'")
