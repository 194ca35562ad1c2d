"""Helpers for building small input tables from Python values. All test data is synthetic."""

import csv
import io
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from trendlens.sources.snapshot_csv import EXPORT_HEADER
from trendlens.sources.snapshots import SNAPSHOT_COLUMNS, parse_snapshots

RAW_SCHEMA = pa.schema([(column, pa.string()) for column in SNAPSHOT_COLUMNS])
FEED_SCHEMA = pa.schema(
    [
        ("delivery_id", pa.int64()),
        ("received_at", pa.timestamp("us", "UTC")),
        *RAW_SCHEMA,
    ]
)

CATEGORIES = {"1": "Songs", "2": "Sketches", "10": "Sketches", "30": "Never Used"}
# A Monday that also begins a 30-day period.
BASE_DATE = date(2024, 3, 18)


def day(day_offset: int) -> date:
    return BASE_DATE + timedelta(days=day_offset)


def written(day_offset: int) -> str:
    return day(day_offset).strftime("%y.%d.%m")


def make_snapshot(
    video_id: str | None, day_offset: int | None, views=None, **fields
) -> dict:
    """Build a raw snapshot row, defaulting unspecified fields to null."""
    trending_date = None if day_offset is None else written(day_offset)
    values = {
        "video_id": video_id,
        "trending_date": trending_date,
        "views": views,
        **fields,
    }
    return {
        name: None if values.get(name) is None else str(values[name])
        for name in RAW_SCHEMA.names
    }


def create_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), RAW_SCHEMA))


def create_typed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return parse_snapshots(create_raw_df(spark, rows))


def create_feed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return parse_snapshots(
        spark.createDataFrame(pa.Table.from_pylist(list(rows), FEED_SCHEMA))
    )


def create_df(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from space-separated column names, inferring types from the values."""
    return spark.createDataFrame(
        pa.table(dict(zip(columns.split(), map(list, zip(*rows)))))
    )


def category_items(titles_by_id: Mapping[str, str]) -> list[dict]:
    return [
        {
            "id": category_id,
            "snippet": {"title": title, "assignable": category_id != "10"},
        }
        for category_id, title in titles_by_id.items()
    ]


def category_json(titles_by_id: Mapping[str, str] = CATEGORIES) -> str:
    return json.dumps({"kind": "list", "items": category_items(titles_by_id)}, indent=1)


def csv_text(
    rows: Iterable[dict], header: Sequence[str] = EXPORT_HEADER, end: str = "\n"
) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header, extrasaction="ignore", lineterminator=end)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def write_tables(
    data_dir: Path,
    snapshots: Iterable[dict] = (),
    feed: Iterable[dict] = (),
    exports: Mapping[str, str] | None = None,
    category_files: Mapping[str, str] | None = None,
) -> str:
    """Write all five input tables to `data_dir` as Parquet and return the directory path."""

    def build_string_table(columns: str, rows: list[tuple]) -> pa.Table:
        schema = pa.schema([(column, pa.string()) for column in columns.split()])
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )

    export_rows = [
        (name, name[:2], content) for name, content in (exports or {}).items()
    ]
    category_rows = list((category_files or {"xa": category_json()}).items())
    tables = {
        "trending_snapshots": pa.Table.from_pylist(list(snapshots), RAW_SCHEMA),
        "snapshot_feed": pa.Table.from_pylist(list(feed), FEED_SCHEMA),
        "snapshot_files": build_string_table("file_name market content", export_rows),
        "category_files": build_string_table("market content", category_rows),
        "category_list": pa.Table.from_pylist([{"items": category_items(CATEGORIES)}]),
    }
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
