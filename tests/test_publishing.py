import json
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, get_file_mtimes, rows_of
from tests.tables import category_json, csv_text, make_snapshot, write_tables
from trendlens.cli import main
from trendlens.operators import ranking
from trendlens.plans import catalog, jobs
from trendlens.plans.published import ENTRY_SCHEMAS, summarize_documents, read_pages
from trendlens.plans.publishing import (
    Layout,
    apply_layout,
    publish_reports,
    resume_reports,
)

_VIDEO = {
    "title": "노래 🌵",
    "channel_title": "c",
    "category_id": "1",
    "tags": "pop",
    "likes": 9,
}
ROWS = [
    make_snapshot("v", 0, 150_000, dislikes=2, **_VIDEO),
    make_snapshot("v", 1, 160_000, **_VIDEO),
]


def read_report_records(report: catalog.Report, output_dir) -> list[dict]:
    part_files = Path(report.folder(str(output_dir))).glob("part-*")
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


@pytest.fixture
def command(spark, tmp_path):
    (tmp_path / "videos.csv").write_text(
        csv_text(ROWS, end="\r\n"), encoding="utf-8", newline=""
    )
    (tmp_path / "categories.json").write_text(category_json())
    input_args = [
        f"--snapshots={tmp_path}/videos.csv",
        f"--categories={tmp_path}/categories.json",
    ]
    return ["reports", *input_args, "--output", f"{tmp_path}/out"]


def test_cli_publishes_six_documents_from_input_files(command, tmp_path):
    main(command)
    (videos,), (weeks,), (months,), (by_views,), (by_days,), (categories,) = (
        read_report_records(report, tmp_path / "out") for report in catalog.REPORTS
    )
    assert videos == {
        "videos": [
            {
                "video_id": "v",
                "title": "노래 🌵",
                "description": None,
                "latest_views": 160_000,
                "latest_likes": 9,
                "latest_dislikes": None,
                "trending_days": [
                    {"date": "2024-03-18", "likes": 9, "dislikes": 2, "views": 150_000},
                    {
                        "date": "2024-03-19",
                        "likes": 9,
                        "dislikes": None,
                        "views": 160_000,
                    },
                ],
            }
        ]
    }
    assert months == {
        "months": [
            {
                "start_date": "2024-03-18T00:00:00.000Z",
                "end_date": "2024-04-17T00:00:00.000Z",
                "tags": [{"tag": "pop", "number_of_videos": 1, "video_ids": ["v"]}],
            }
        ]
    }
    assert weeks["weeks"][0]["total_views"] == 10_000
    assert by_views["channels"][0]["videos_views"] == [
        {"video_id": "v", "views": 160_000}
    ]
    assert by_days["channels"][0]["total_trending_days"] == 4
    assert categories["categories"][0]["videos"][0]["ratio_likes_dislikes"] == 4.5

    mtimes_before = get_file_mtimes(tmp_path / "out")
    main([*command, "--resume"])
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_cli_paginates_rows_layout(command, tmp_path):
    with pytest.raises(ValueError, match="layout 'rows'"):
        main([*command, "--page-size", "1"])
    main([*command, "--resume", "--layout", "rows", "--page-size", "1"])
    pages = read_report_records(catalog.LONGEST_TRENDING, tmp_path / "out")
    views_by_page = {
        page["page"]: [day["views"] for day in page["trending_days"]] for page in pages
    }
    assert views_by_page == {1: [150_000], 2: [160_000]}


def test_resume_requires_matching_output_format(spark, awkward_dir, command, tmp_path):
    inputs = replace(jobs.read_archive_inputs(spark, awkward_dir), omit_nulls=True)
    resume_reports(
        inputs, f"{tmp_path}/out", Layout.ROWS, [catalog.CATEGORY_BEST_RATIO]
    )
    mtimes_before = get_file_mtimes(tmp_path / "out")
    matching_args = ["--resume", "--layout", "rows", "--omit-nulls"]
    for mismatched_args in (
        matching_args[:1],
        matching_args[:3],
        [*matching_args, "--page-size", "5"],
    ):
        with pytest.raises(ValueError, match="begun in the format 'rows-no-nulls'"):
            main([*command, *mismatched_args])
    with pytest.raises(ValueError, match="not 'entries-no-nulls'"):
        resume_reports(inputs, f"{tmp_path}/out", Layout.ENTRIES)
    assert get_file_mtimes(tmp_path / "out") == mtimes_before
    main([*command, *matching_args])
    (video,) = read_report_records(catalog.LONGEST_TRENDING, tmp_path / "out")
    assert "description" not in video and video["latest_likes"] == 9


def test_pages_are_bounded_and_complete_for_hot_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ranking, "LARGE_GROUP_ROWS", 20)
    rows = [make_snapshot("hot", n % 5, n, **_VIDEO) for n in range(60)]
    rows += [
        make_snapshot(f"v{n // 2}", n % 2, 100_000 + n, **_VIDEO) for n in range(60)
    ]
    rows += [
        make_snapshot(f"w{n}", n, n, channel_title=f"c{n}", tags=f"t{n}")
        for n in range(60)
    ]
    inputs = jobs.read_archive_inputs(spark, write_tables(tmp_path / "data", rows))
    publish_reports(replace(inputs, page_size=7), f"{tmp_path}/out", Layout.ROWS)
    for report in catalog.REPORTS[:5]:
        items_by_entry = defaultdict(list)
        for *entry, items, _ in (
            read_pages(spark, report, f"{tmp_path}/out").sort("page").collect()
        ):
            assert 0 < len(items) <= 7
            items_by_entry[tuple(entry)] += items
        assert max(map(len, items_by_entry.values())) >= 30
        expected = report.compute(inputs).collect()
        assert_same_rows(
            [(*entry, items) for entry, items in items_by_entry.items()], expected
        )


def test_nothing_is_written_if_one_report_exists(command, tmp_path):
    Path(catalog.CATEGORY_BEST_RATIO.folder(f"{tmp_path}/out")).mkdir(parents=True)
    with pytest.raises(FileExistsError, match=catalog.CATEGORY_BEST_RATIO.name):
        main(command)
    assert get_file_mtimes(tmp_path / "out") == {}


def test_single_report_is_not_overwritten(spark, awkward_dir, tmp_path):
    jobs.run_category_best_ratio(spark, awkward_dir, str(tmp_path))
    with pytest.raises(FileExistsError, match="already published"):
        jobs.run_category_best_ratio(spark, awkward_dir, str(tmp_path))


@pytest.mark.parametrize("report", catalog.REPORTS, ids=lambda report: report.name)
def test_documents_match_declared_schema(spark, awkward_dir, report):
    expected_schema = StructType.fromDDL(
        f"{report.array_name} array<struct<{ENTRY_SCHEMAS[report]}>>"
    )
    document_df = apply_layout(
        report, jobs.read_archive_inputs(spark, awkward_dir), Layout.DOCUMENT
    )
    assert document_df.schema.simpleString() == expected_schema.simpleString()


def test_empty_input_produces_empty_arrays(spark, tmp_path):
    publish_reports(
        jobs.read_archive_inputs(spark, write_tables(tmp_path / "data")),
        f"{tmp_path}/out",
    )
    for report in catalog.REPORTS:
        assert read_report_records(report, tmp_path / "out") == [
            {report.array_name: []}
        ]


def test_resume_completes_failed_run_without_rewriting_published_reports(
    spark, awkward_dir, tmp_path
):
    inputs = jobs.read_archive_inputs(spark, awkward_dir)
    output_dir = f"{tmp_path}/resumed"
    target_report = catalog.REPORTS[3]

    def compute_with_failure(report_inputs):
        return target_report.compute(report_inputs).filter(
            "assert_true(position < 5, 'power cut') IS NULL"
        )

    patched_reports = [
        *catalog.REPORTS[:3],
        replace(target_report, compute=compute_with_failure),
        *catalog.REPORTS[4:],
    ]
    with pytest.raises(Exception, match="power cut"):
        resume_reports(inputs, output_dir, reports=patched_reports)
    mtimes_before = get_file_mtimes(Path(output_dir))
    # Simulate a truncated part file left by a killed writer.
    Path(target_report.folder(output_dir)).mkdir(exist_ok=True)
    Path(target_report.folder(output_dir), "part-00000.json").write_text(
        '{"channels": [{"chan'
    )

    assert resume_reports(inputs, output_dir) == list(catalog.REPORTS[3:])
    mtimes_after = get_file_mtimes(Path(output_dir))
    assert mtimes_before.items() <= mtimes_after.items()
    assert resume_reports(inputs, output_dir) == []
    assert get_file_mtimes(Path(output_dir)) == mtimes_after

    publish_reports(inputs, f"{tmp_path}/unbroken")
    expected = rows_of(summarize_documents(spark, f"{tmp_path}/unbroken"))
    assert rows_of(summarize_documents(spark, output_dir)) == expected
