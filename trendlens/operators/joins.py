"""Null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left`.

    Also use this to join a per-key aggregate back to rows with skewed keys. Each side gets its
    own shuffle, which adaptive query execution needs in order to split a skewed partition;
    a plain join would reuse the aggregate's partitioning and process each key in a single task.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined.drop(*key_aliases.values())


def join_top_ranked(
    df: DataFrame, top_ranked: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose keys appear in `top_ranked` and add its columns.

    `top_ranked` is broadcast to avoid shuffling `df`. It must therefore be a top-k result,
    either global or per calendar bucket, whose size is independent of the data volume.
    """
    return join_null_safe(df, broadcast(top_ranked), keys)
