"""Tag parsing. Each snapshot has one pipe-delimited tag string, with most tags double-quoted."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, split


def strip_quotes(tags: Column | str) -> Column:
    """Remove all double quotes from a tag string."""
    return replace(tags, lit('"'))


def split_tags(tags: Column | str) -> Column:
    """Split a tag string into unquoted tags, preserving order, whitespace, case and empty tags."""
    return split(strip_quotes(tags), r"\|")
