"""Assigns rows to shards using Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own permutation of the slots of a prime-sized lookup table, and shards claim
their first free slot in round-robin order. Slot counts differ by at most one between shards, and
adding or removing a shard moves few rows among the rest. The table depends only on the shard
names, so assigning a row takes one hash and one lookup, with no shuffle.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

from trendlens.llm.tables import read_table

TABLE_SIZE = 65_537
# Capped because the table is broadcast. Enough for 20,000 shards with 100 slots each.
MAX_TABLE_SIZE = 2_100_000


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add each row's `slot` and `shard` name, replacing any existing columns with those names.

    Assignment depends only on the key: duplicate rows and equal keys share a shard, as do all null
    keys. Empty input gives empty output. Keep `table_size` fixed when adding or removing shards.
    """
    names = sorted(shards)
    slot_owners = ",".join(map(str, build_lookup_table(names, table_size)))
    lookup = (
        df.sparkSession.range(1, numPartitions=1)
        .select(posexplode(split(lit(slot_owners), ",")).alias("slot", "owner"))
        .select("slot", lit(names)[col("owner").cast("int")].alias("shard"))
    )
    slot = pmod(xxhash64(key), lit(table_size)).cast("int")
    with_slot = df.withColumn("slot", slot).drop("shard")
    with_shard = with_slot.join(broadcast(lookup), with_slot["slot"] == lookup["slot"])
    return with_shard.drop(lookup["slot"])


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows as Parquet, partitioned by `shard`. Large shards are split across tasks."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def build_lookup_table(shards: Sequence[str], size: int) -> list[int]:
    """Return the index of the shard that owns each slot."""
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError(
            "there must be between one and table_size shards, with distinct names"
        )
    if size > MAX_TABLE_SIZE or not _is_prime(size):
        raise ValueError(f"table_size must be a prime of at most {MAX_TABLE_SIZE}")
    slot_owners: dict[int, int] = {}
    round_robin = cycle(
        [
            (index, _iter_preferred_slots(name, size))
            for index, name in enumerate(shards)
        ]
    )
    for index, preferences in islice(round_robin, size):
        slot_owners[next(slot for slot in preferences if slot not in slot_owners)] = (
            index
        )
    return [slot_owners[slot] for slot in range(size)]


def _iter_preferred_slots(shard: str, size: int) -> Iterator[int]:
    """Yield slots in the shard's preference order. The size is prime, so any stride covers all."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8], "big") % size
    stride = int.from_bytes(digest[8:16], "big") % (size - 1) + 1
    return ((offset + i * stride) % size for i in range(size))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )


def run_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 256 shards."""
    shards = [f"shard-{index:03}" for index in range(256)]
    return assign_shards(read_table(spark, data_dir, "documents"), shards)
