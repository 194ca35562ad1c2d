"""Duplicate key detection that avoids shuffling wide rows when most keys are unique."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from trendlens.storage.workspace import store

# The duplicate-key bitmap is broadcast, so it is capped at this many 64-bit words.
_BITMAP_WORDS = 1 << 19


def split_duplicate_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with definitely unique keys and possible duplicates.

    Rows with the same key stay together. A bitmap collision can flag a unique key as a duplicate,
    which only costs extra work. Only key hashes are shuffled, and the input is scanned three times.
    """
    hashed = df.withColumn("_hash", xxhash64(*keys))
    word_index = expr(f"pmod(shiftright(_hash, 6), {_BITMAP_WORDS}) AS _word")
    mask = "shiftleft(1L, int(_hash & 63))"
    duplicates = hashed.groupBy("_hash").count().filter("count > 1")
    bitmap = store(
        duplicates.groupBy(word_index).agg(expr(f"bit_or({mask}) AS _bits")),
        "repeated-keys",
    )
    joined = hashed.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    is_unique = expr(f"(coalesce(_bits, 0) & {mask}) = 0")
    return joined.filter(is_unique).select(*df.columns), joined.filter(
        ~is_unique
    ).select(*df.columns)
