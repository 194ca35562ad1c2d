"""Test reading raw CSV and JSON sources. The malformed files are synthetic test data."""

import gzip
import random

import pytest

from tests.awkward import TEXTS
from tests.support import assert_same_rows, rows_of
from tests.tables import category_json, csv_text, create_df, make_snapshot
from trendlens.sources.categories import (
    read_category_documents,
    read_category_file,
    read_market_categories,
    report_unreadable,
)
from trendlens.sources.csv_text import Escape
from trendlens.sources.raw_files import restore_files
from trendlens.sources.snapshot_csv import (
    EXPORT_HEADER,
    parse_snapshot_csv,
    read_csv_records,
    read_snapshot_csv,
)
from trendlens.sources.snapshots import SNAPSHOT_COLUMNS
from trendlens.streaming import intake

BOM = "\N{BYTE ORDER MARK}"
EDGE_CASE_TEXTS = [
    *TEXTS,
    '"',
    '""',
    '\\"',
    '",',
    ',"',
    "\n",
    "\n\n#x\n",
    "#x",
    "\t",
    "x" * 20_000,
]
EDGE_CASE_TEXTS += [
    "null",
    "NaN",
    "\\N",
    "\N{LINE SEPARATOR}",
    "\x00",
    ",".join(EXPORT_HEADER),
]
EDGE_CASE_ROWS = [dict.fromkeys(SNAPSHOT_COLUMNS, text) for text in EDGE_CASE_TEXTS]


def write(directory, files: dict[str, str]) -> str:
    for name, content in files.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


def build_expected_rows(file_name, rows):
    return [
        (file_name, *(row[column] or None for column in SNAPSHOT_COLUMNS))
        for row in rows
    ]


@pytest.fixture(params=["whole files", "blocks", "compressed", "table", "stream"])
def read(request, spark, tmp_path, tmp_path_factory, monkeypatch):
    """Provide a CSV export reader for each read mode. All modes must return the same rows."""

    def read_files(files):
        block_bytes = max(map(len, files.values())) // 30
        if request.param == "table":
            return parse_snapshot_csv(
                create_df(spark, "file_name content", files.items())
            ).collect()
        if request.param == "whole files":
            return read_snapshot_csv(spark, write(tmp_path, files)).collect()
        if request.param == "blocks":
            return read_snapshot_csv(
                spark, write(tmp_path, files), block_bytes
            ).collect()
        if request.param == "compressed":
            for name, content in files.items():
                (tmp_path / f"{name}.gz").write_bytes(gzip.compress(content.encode()))
            rows = read_snapshot_csv(spark, str(tmp_path), block_bytes).collect()
            return [(name.removesuffix(".gz"), *values) for name, *values in rows]
        ingested_rows = []
        monkeypatch.setattr(
            intake, "distribute", lambda df, *_: ingested_rows.extend(df.collect())
        )
        job = intake.CsvIngest(
            spark, str(tmp_path_factory.mktemp("ingest")), block_bytes
        )
        job.catch_up(job.watch(write(tmp_path, files)))
        return [row[:-1] for row in ingested_rows]

    return read_files


def test_preserves_values_across_line_endings(read):
    files = {}
    for style, newline in {"lf": "\n", "crlf": "\r\n"}.items():
        text = csv_text(EDGE_CASE_ROWS, end=newline)
        files |= {f"{style}.csv": text, f"{style}+blank.csv": text + newline}
        files[f"{style} open.csv"] = text.removesuffix(newline)
    assert_same_rows(
        read(files),
        [row for name in files for row in build_expected_rows(name, EDGE_CASE_ROWS)],
    )


def test_mixed_line_endings_quoted_crlf_and_bare_cr(read):
    rows = [
        make_snapshot("a", 0, description="x\r\ny"),
        make_snapshot("b", 1, title="x|y", description="d"),
    ]
    files = {}
    for name, (first_eol, second_eol) in {
        "[1].csv": ("\r\n", "\n"),
        "{2}.csv": ("\n", "\r\n"),
    }.items():
        appended_text = csv_text(rows, end=second_eol).removeprefix(
            csv_text([], end=second_eol)
        )
        files[name] = (csv_text(rows, end=first_eol) + appended_text).replace("|", "\r")
    rows[1]["title"] = "x\ry"
    assert_same_rows(
        read(files),
        [row for name in files for row in build_expected_rows(name, rows * 2)],
    )


def test_parses_header_per_file(read):
    rows = [make_snapshot("v", 0, 5, title="t", description="d")]
    header = ["", *reversed(SNAPSHOT_COLUMNS), "other.column", "one\nmore"]
    files = {
        "a.csv": csv_text(rows, header, "\r\n"),
        "b.csv": BOM + csv_text(rows),
        "c.csv": "",
    }
    assert_same_rows(
        read(files),
        build_expected_rows("a.csv", rows) + build_expected_rows("b.csv", rows),
    )


@pytest.mark.parametrize("block_bytes", [7, 1000])
def test_backslash_escapes(spark, tmp_path, block_bytes):
    text = 'a,b\n"say \\"hi,\n\\\\",c:\\d\n"\\n",""\n'
    input_dir = write(tmp_path, {"a.csv": text})
    records_df = read_csv_records(
        spark, input_dir, ["a", "b"], block_bytes, Escape.BACKSLASH
    )
    assert rows_of(records_df, "a", "b") == [("\\n", None), ('say "hi,\n\\', "c:\\d")]


def test_short_long_blank_and_quoted_empty_records(read):
    text = csv_text([]) + "short,24.18.03\n\nlong" + ",x" * 20 + '\n"","",""\n'
    assert_same_rows(
        read({"a.csv": text, "only_header.csv": csv_text([])}),
        [
            ("a.csv", "short", "24.18.03", *[None] * 8),
            ("a.csv", "long", *["x"] * 9),
            ("a.csv", *[None] * 10),
        ],
    )


def test_reads_records_spanning_multiple_blocks(spark, tmp_path):
    rng = random.Random(6)
    fragments = ["\n", "\n", '"', ",", "\r\n", "a,24.18.03,looks like a record", "é"]
    rows = [
        make_snapshot(
            str(n),
            0,
            description="".join(rng.choices(fragments, k=rng.choice([1, 5, 200]))),
        )
        for n in range(40)
    ]
    files = {
        "large.csv": BOM + csv_text(rows, end="\r\n"),
        "small.csv": csv_text(rows[:1]),
    }
    write(tmp_path, files)
    records_df = read_snapshot_csv(spark, str(tmp_path), block_bytes=100)
    assert len(files["large.csv"]) > 100 * 100
    assert_same_rows(
        records_df.collect(),
        build_expected_rows("large.csv", rows)
        + build_expected_rows("small.csv", rows[:1]),
    )


def test_resolves_columns_by_header_name(spark, tmp_path):
    rows = [make_snapshot("v", 0, 5, title="t", description="d")]
    header = ["", *reversed(SNAPSHOT_COLUMNS), "other.column", "one more"]
    write(tmp_path, {"a.csv": BOM + csv_text(rows, header, "\r\n")})
    assert rows_of(
        read_snapshot_csv(spark, f"{tmp_path}/a.csv")
    ) == build_expected_rows("a.csv", rows)


def test_error_names_missing_column(spark, tmp_path):
    header = [column for column in EXPORT_HEADER if column != "likes"]
    with pytest.raises(Exception, match="header of a.csv lacks the columns likes"):
        read_snapshot_csv(
            spark, write(tmp_path, {"a.csv": csv_text([], header)})
        ).count()


def test_raises_if_any_file_has_invalid_header(read):
    rows = [make_snapshot("v", 0, 5, likes=1, dislikes=2)]
    header = [column for column in EXPORT_HEADER if column != "likes"]
    with pytest.raises(Exception, match="header of b.csv.* lacks the columns likes"):
        read({"a.csv": csv_text(rows * 9), "b.csv": csv_text(rows, header)})


def test_reads_valid_json_and_reports_malformed_documents(spark, tmp_path, caplog):
    valid_json = category_json({"1": "Songs"})
    documents = {
        "good": valid_json,
        "marked": BOM + valid_json,
        "bare": '{"items": [{"id": "7"}]}',
        "none": "{}",
        "cut": valid_json[:-1],
        "trailing": valid_json + "x",
        "twice": f"{valid_json}, {valid_json}",
        "page": "<p>Try again later</p>",
        "quotes": valid_json.replace('"', "'"),
        "void": "",
    }
    input_dir = write(
        tmp_path, {f"{name}.json": text for name, text in documents.items()}
    )
    assert rows_of(read_market_categories(spark, input_dir)) == [
        ("bare", 1, "7", None, None),
        ("good", 1, "1", "Songs", True),
        ("marked", 1, "1", "Songs", True),
    ]
    malformed_files = [
        f"{name}.json"
        for name in ("cut", "page", "quotes", "trailing", "twice", "void")
    ]
    assert (
        report_unreadable(read_category_documents(spark, input_dir)) == malformed_files
    )
    assert "cut.json" in caplog.text
    with pytest.raises(ValueError, match="not a valid JSON document"):
        read_category_file(spark, f"{input_dir}/cut.json")


def test_files_are_restored_byte_for_byte(spark, tmp_path):
    files = {"a b.csv": "x\r\né🌵", "c%20.gz": "plain", "empty": ""}
    for _ in range(2):
        restore_files(
            create_df(spark, "file_name content", files.items()),
            str(tmp_path / "in box"),
        )
    restored = {
        path.name: path.read_bytes().decode()
        for path in (tmp_path / "in box").iterdir()
    }
    assert restored == files
    with pytest.raises(Exception, match="exists with other content"):
        restore_files(
            create_df(spark, "file_name content", [("empty", "x")]),
            str(tmp_path / "in box"),
        )


def test_restore_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a plain file name"):
        restore_files(
            create_df(spark, "file_name content", [("../x", "")]),
            str(tmp_path / "inbox"),
        )
    assert not (tmp_path / "x").exists()
