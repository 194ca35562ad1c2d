"""Exact deduplication with hierarchical block ids, using only built-in Spark functions.

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer id
(the `name` column). Adjacent ids are paired and assigned new ids in the same way, until each text
has a single id. That id and its level identify the text. Hashes are only used for bucketing, so
hash collisions cannot cause false matches.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, dense_rank, desc, expr, struct, xxhash64

from trendlens.llm.documents import ascii_lower, select_rows, text_or_empty
from trendlens.llm.scratch import Scratch, keep, scratch_space
from trendlens.llm.tables import read_table
from trendlens.operators.joins import join_null_safe

# Buckets with more blocks than this are considered skewed and deduplicated before sorting.
_SKEWED_BUCKET_BLOCKS = 256
# Only the largest skewed buckets' ids are broadcast; the rest are sorted without deduplication.
_MAX_SKEWED_BUCKETS = 250_000


def exact_duplicates(documents: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group duplicates, returning doc_id, keep_id, group_size, kept and text_sha256 for each row.

    Texts match if they are identical after ASCII lowercasing; null is treated as empty. Exactly
    one row per group is kept, the one with the largest doc_id, even if that row is duplicated.
    Null doc_ids sort lowest. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    content = ascii_lower(text_or_empty()).cast("binary").alias("content")
    with scratch_space(documents.sparkSession, "block-names") as scratch:
        texts = scratch.store(
            documents.select("doc_id", content).selectExpr(
                "*",
                "monotonically_increasing_id() AS row",
                "sha2(content, 256) AS text_sha256",
            )
        )
        text_ids = _compute_text_ids(_split_into_blocks(texts, block_bytes), scratch)
        members = keep(texts.drop("content").join(text_ids, "row"), "text-identities")
    groups = members.groupBy("level", "name").agg(
        expr("max(struct(doc_id, row)) AS keeper"), expr("count(*) AS group_size")
    )
    return join_null_safe(members, groups, ["level", "name"]).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row = keeper.row AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that `exact_duplicates` marks as kept, preserving all columns."""
    key = struct("doc_id", xxhash64("text").alias("version"))
    groups = exact_duplicates(documents.select(key.alias("doc_id"), "text"))
    selection = groups.filter("kept").selectExpr("doc_id AS key", "1 AS copies")
    return select_rows(documents, key, selection)


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Explode texts into blocks with a `position` and `value`. Empty text has one empty block."""
    last_pos = f"int(greatest(length(content) - 1, 0) div {block_bytes})"
    positions = texts.selectExpr(
        "row", "content", f"explode(sequence(0, {last_pos})) AS position"
    )
    blocks = positions.selectExpr(
        "row",
        "position",
        f"{last_pos} AS last_position",
        f"substring(content, position * {block_bytes} + 1, {block_bytes}) AS value",
    )
    return blocks.withColumn("bucket", F.hash("value"))


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the next level's values. A leftover last id is paired with null."""
    pairs = block_ids.groupBy(
        "row",
        expr("shiftright(position, 1) AS pair"),
        expr("shiftright(last_position, 1) AS last_position"),
    ).agg(
        struct(
            expr("max(IF(position % 2 = 0, name, NULL)) AS left"),
            expr("max(IF(position % 2 = 1, name, NULL)) AS right"),
        ).alias("value")
    )
    return pairs.withColumnRenamed("pair", "position").withColumn(
        "bucket", F.hash("value")
    )


def _compute_text_ids(blocks: DataFrame, scratch: Scratch) -> DataFrame:
    """Reduce each `row` to a single id (`name`) and the `level` at which it was assigned."""
    levels = [scratch.store(_assign_block_ids(blocks))]
    max_position = levels[0].agg(F.max("last_position")).first()[0] or 0
    for _ in range(max_position.bit_length()):
        pairs = _pair_adjacent_ids(levels[-1].filter("last_position > 0"))
        levels.append(scratch.store(_assign_distinct_value_ids(pairs)))
    root_ids = (
        block_ids.filter("last_position = 0").selectExpr(
            "row", f"{level} AS level", "name"
        )
        for level, block_ids in enumerate(levels)
    )
    return reduce(DataFrame.union, root_ids)


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Assign the same ids as `_assign_distinct_value_ids`, shuffling most of the text only once."""
    sizes = blocks.groupBy("bucket").count().filter(f"count > {_SKEWED_BUCKET_BLOCKS}")
    largest = sizes.orderBy(desc("count"), "bucket").limit(_MAX_SKEWED_BUCKETS)
    skewed = broadcast(largest.select("bucket"))
    unskewed = _with_rank_id(blocks.join(skewed, "bucket", "anti")).drop(
        "bucket", "value"
    )
    return unskewed.unionByName(
        _assign_distinct_value_ids(blocks.join(skewed, "bucket", "semi"))
    )


def _assign_distinct_value_ids(df: DataFrame) -> DataFrame:
    """Rank the distinct values and join their ids back. Spark can split this join on skew."""
    value_ids = _with_rank_id(df.select("bucket", "value").distinct())
    return df.join(value_ids, ["bucket", "value"]).drop("bucket", "value")


def _with_rank_id(df: DataFrame) -> DataFrame:
    """Add the id column `name`: the bucket in the high 32 bits plus the value's rank within it."""
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    return df.withColumn("name", expr("shiftleft(bigint(bucket), 32)") + rank)


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document to keep."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
