"""Reads category lists from whole-file JSON documents into a small dimension table."""

import logging
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, from_json, lit, regexp_replace

from trendlens.sources.raw_files import source_file_name

ITEMS_SCHEMA = (
    "items array<struct<id string, snippet struct<title string, assignable boolean>>>"
)

_log = logging.getLogger(__name__)


def read_category_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each JSON file at `path` into a row of file_name, readable and items.

    A file is readable only if its entire content is valid JSON. Malformed files get null items,
    even if partially parseable, so a truncated document is not mistaken for a shorter list.
    """
    # Spark's JSON parser stops after the first value. Wrap the document in an array that ends with
    # a sentinel element to detect both truncation and trailing content.
    text = expr("trim(LEADING '\N{BYTE ORDER MARK}' FROM value)")
    wrapped = concat(lit("["), text, lit(', {"_last": true}]'))
    schema = f"array<struct<{ITEMS_SCHEMA}, _last boolean>>"
    parsed = from_json(wrapped, schema, {"allowSingleQuotes": "false"})
    return (
        spark.read.text(path, wholetext=True)
        .select(source_file_name().alias("file_name"), parsed.alias("parsed"))
        .selectExpr(
            "*", "(size(parsed) = 2 AND get(parsed, 1)._last) IS TRUE AS readable"
        )
        .selectExpr(
            "file_name", "readable", "IF(readable, parsed[0].items, NULL) AS items"
        )
    )


def report_unreadable(documents: DataFrame) -> list[str]:
    """Log and return the file names of unreadable documents (at most one per market)."""
    # An empty file produces no rows, so it only appears in the input file listing.
    input_names = {unquote(uri.rsplit("/", 1)[-1]) for uri in documents.inputFiles()}
    readable_rows = documents.filter("readable").select("file_name").collect()
    unreadable_names = sorted(input_names - {row.file_name for row in readable_rows})
    if unreadable_names:
        _log.warning("unreadable category files: %s", ", ".join(unreadable_names))
    return unreadable_names


def flatten_categories(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode `items` into rows of the `keep` columns, 1-based position, id, title, assignable."""
    return documents.selectExpr(*keep, "posexplode(items) AS (index, item)").selectExpr(
        *keep,
        "index + 1L AS position",
        "item.id",
        "item.snippet.title",
        "item.snippet.assignable",
    )


def read_category_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the categories from one JSON file. Raise ValueError if it is unreadable."""
    documents = read_category_documents(spark, path)
    if report_unreadable(documents):
        raise ValueError(f"{path} is not a valid JSON document")
    return flatten_categories(documents)


def read_market_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Read categories from a folder of `<market>.json` files. Log and skip unreadable files."""
    documents = read_category_documents(spark, folder)
    report_unreadable(documents)
    market = regexp_replace("file_name", r"\.json\z", "")
    return flatten_categories(documents.withColumn("market", market), keep=["market"])


def with_category_name(
    df: DataFrame, categories: DataFrame, how: str = "left", also_on: Sequence[str] = ()
) -> DataFrame:
    """Add `category_name` by joining on `category_id`; "inner" drops null and unmatched ids.

    Spark broadcasts the categories automatically as long as their file is small enough.
    """
    category_lookup = categories.selectExpr(
        *also_on, "id AS category_id", "title AS category_name"
    )
    joined = df.join(category_lookup, [*also_on, "category_id"], how)
    return joined.selectExpr(*df.columns, "category_name")
