"""Assign rows to shards with Maglev consistent hashing.

Shards fill a lookup table round-robin, each taking the next free slot in its own permutation
(Eisenbud et al. 2016, "Maglev: A Fast and Reliable Software Network Load Balancer"). Slots are
distributed evenly, and adding or removing a shard reassigns few of the other shards' slots.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.rows import column
from chartmill.llm.corpus import read_table, encode_utf8
from chartmill.session import create_scratch_folder

TABLE_SIZE = 65_537
# Capped because the lookup table is broadcast. This allows 10,000 shards with 100 slots each.
MAX_TABLE_SIZE = 1 << 20
NUM_SHARDS = 64


def make_shard_names(num_shards: int) -> list[str]:
    """Return shard names that remain stable when the number of shards changes."""
    return [f"shard-{index:05d}" for index in range(num_shards)]


def preference_order(shard: str, size: int) -> Iterator[int]:
    """Return a shard's slot permutation. `size` must be prime so any step visits every slot."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8], "big")
    step = int.from_bytes(digest[8:16], "big") % (size - 1) + 1
    return ((offset + i * step) % size for i in range(size))


def fill_lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """Build the slot-to-shard lookup table. The result is independent of the order of `shards`."""
    if not (
        2 <= size <= MAX_TABLE_SIZE
        and all(size % n for n in range(2, math.isqrt(size) + 1))
    ):
        raise ValueError(
            f"the table size must be a prime of at most {MAX_TABLE_SIZE}, not {size}"
        )
    preferences = {shard: preference_order(shard, size) for shard in sorted(shards)}
    if not 0 < len(preferences) <= size:
        raise ValueError(
            f"a table of {size} slots cannot hold {len(preferences)} shards"
        )
    slot_to_shard: dict[int, str] = {}
    for shard, permutation in islice(cycle(preferences.items()), size):
        slot_to_shard[
            next(slot for slot in permutation if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def assign_shards(
    df: DataFrame, shards: Sequence[str], key: str = "doc_id", size: int = TABLE_SIZE
) -> DataFrame:
    """Add `slot` and `shard` columns based on the hash of `key`, without a shuffle.

    Keys are hashed as strings, so the key column's type can change. Rows with equal keys, including
    nulls, go to the same shard. Existing `slot` and `shard` columns are replaced, and empty input
    returns an empty DataFrame.
    """
    lookup_table = pa.table(
        {"slot": range(size), "shard": fill_lookup_table(shards, size)}
    )
    slot = F.pmod(F.xxhash64(column(key).cast("string")), F.lit(size))
    slotted_df = df.withColumn("slot", slot).drop("shard")
    sharded_df = slotted_df.join(
        F.broadcast(df.sparkSession.createDataFrame(lookup_table)), "slot"
    )
    return sharded_df.select(*map(column, slotted_df.columns), "shard")


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write Parquet partitioned by `shard` to a new folder, and read it back.

    Oversized shards are split across multiple write tasks.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus in shards and return each stored document's slot, shard and byte size."""
    sharded_df = assign_shards(
        read_table(spark, data_dir, "documents"), make_shard_names(NUM_SHARDS)
    )
    stored_df = write_shards(
        sharded_df, f"{create_scratch_folder(spark, 'shards')}/documents"
    )
    n_bytes = F.octet_length(encode_utf8()).cast("long").alias("n_bytes")
    return stored_df.select("doc_id", "slot", "shard", n_bytes)
