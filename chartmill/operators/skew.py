"""Skew-resistant joins and row expansion.

Spark's adaptive skew handling does not apply when one side of a join is an aggregate, as nearly
every lookup here is. Hot keys are therefore detected up front and salted. If there are none, the
plan is a regular join.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.rows import column
from chartmill.session import materialize
from chartmill.settings import BROADCAST_BYTES, HOT_KEY_ROWS, SHUFFLE_PARTITIONS

# A key is hot if its row count exceeds this fraction of the average rows per task.
HOT_KEY_TASK_FRACTION = 0.25

# Keys outside the top 4096 each hold under 1/4096 of the rows and are joined unsalted.
MAX_HOT_KEYS = 4096

# Salt buckets are hash-partitioned, so many are needed per task to balance the load.
SALT_BUCKETS_PER_TASK = 16
STREAMING_SALT_BUCKETS = 32

# Per-value memory overhead in a hashed relation.
VALUE_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class HotKeys:
    """Salt bucket counts per hot key. Keys are stored as hashes to keep IDs out of query plans."""

    slices: Mapping[int, int]
    slices_of_others: int = 1

    def __bool__(self) -> bool:
        return bool(self.slices) or self.slices_of_others > 1

    def include(self, *on: str) -> Column:
        """Return a boolean column indicating whether the row's key is one of the hot keys."""
        return F.xxhash64(*on).isin(list(self.slices))

    def scatter(self, df: DataFrame, on: Sequence[str], salt_col: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The hash includes the input partition ID so that exact duplicates are distributed too.
        Unlike a random salt, it is stable across task retries. Maps can only be hashed as strings.
        """
        values = (
            column(c).cast("string") if "map<" in t else column(c) for c, t in df.dtypes
        )
        row_hash = F.xxhash64(F.spark_partition_id(), *values)
        return df.withColumn(
            salt_col, F.pmod(row_hash, self._slices_of(on)).cast("int")
        )

    def replicate(self, df: DataFrame, on: Sequence[str], salt_col: str) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), self._slices_of(on) - 1))
        )

    def _slices_of(self, on: Sequence[str]) -> Column:
        if not self.slices:
            return F.lit(self.slices_of_others)
        buckets = F.create_map(*map(F.lit, chain.from_iterable(self.slices.items())))
        return F.when(self.include(*on), buckets[F.xxhash64(*on)]).otherwise(
            self.slices_of_others
        )


def find_hot_keys(df: DataFrame, *on: str) -> HotKeys:
    """Find keys that would each account for a significant fraction of a task's rows.

    Only the key columns are read, and only their hashes are shuffled.
    """
    min_rows = HOT_KEY_ROWS.get(df.sparkSession)
    num_tasks = SHUFFLE_PARTITIONS.get(df.sparkSession)
    key_counts = df.rollup(F.xxhash64(*on)).count().where(F.col("count") > min_rows)
    top_counts = dict(key_counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS))
    threshold = max(
        min_rows, HOT_KEY_TASK_FRACTION * top_counts.pop(None, 0) / num_tasks
    )
    splits = {
        key: math.ceil(n / threshold) for key, n in top_counts.items() if n > threshold
    }
    return HotKeys(
        {key: SALT_BUCKETS_PER_TASK * min(num_tasks, n) for key, n in splits.items()}
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `facts`, which may be skewed, to a `lookup` of any size with few rows per key.

    `how` must be an inner or left join type. Pass `hot` when keys can be counted on a cheaper
    DataFrame than `facts`, such as its source table; it affects load balance, never the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of a replicated lookup"
        )
    if hot is None:
        hot = find_hot_keys(facts, *on)
    if not hot:
        return facts.join(lookup, list(on), how)
    salted_facts = hot.scatter(facts, on, "_salt")
    replicated_lookup = hot.replicate(lookup, on, "_salt")
    return salted_facts.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, hot: tuple[HotKeys, HotKeys]
) -> DataFrame:
    """Inner join with skew on either or both sides. `hot` holds the left and right hot keys."""
    sides, join_keys = [left, right], [key]
    for side, hot_keys in enumerate(hot):
        if hot_keys:
            join_keys.append(f"_salt_{side}")
            sides[side] = hot_keys.scatter(sides[side], [key], join_keys[-1])
            sides[1 - side] = hot_keys.replicate(sides[1 - side], [key], join_keys[-1])
    return sides[0].join(sides[1], join_keys).drop(*join_keys[1:])


def _total_bytes(columns: Sequence[str]) -> Column:
    sizes = (
        F.octet_length(column(name).cast("string")).cast("long") for name in columns
    )
    return F.sum(
        sum(F.coalesce(size, F.lit(0)) + VALUE_OVERHEAD_BYTES for size in sizes)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory broadcast size of `df`. Returns 0 if and only if it is empty."""
    return df.agg(_total_bytes(df.columns)).first()[0] or 0


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if `lookup` fits the limit, otherwise fall back to a salted join."""
    if estimate_size_bytes(lookup) <= BROADCAST_BYTES.get(lookup.sparkSession):
        return facts.join(F.broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how)


def tiered_join(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join optimized for facts dominated by a few keys, such as words in text.

    A lookup over the broadcast limit is grouped into one record per key and filtered to the keys in
    `facts`. If it is still too large, the most frequent keys are broadcast up to the limit, and
    only facts with less frequent keys are shuffled.
    """
    if estimate_size_bytes(lookup) <= BROADCAST_BYTES.get(lookup.sparkSession):
        return facts.join(F.broadcast(lookup), key, "left")
    values = F.struct(*map(column, lookup.drop(key).columns))
    grouped = (
        lookup.repartition(key)
        .groupBy(key)
        .agg(F.collect_list(values).alias("_matches"))
    )
    joined = _join_by_tiers(facts, grouped, key)
    return joined.select("*", F.inline_outer("_matches")).drop("_matches")


def _join_by_tiers(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join `_matches` onto `facts` by frequency tier. A key's tier is ceil(log2(row count))."""
    spark = lookup.sparkSession
    max_bytes = BROADCAST_BYTES.get(spark)
    key_tiers = facts.groupBy(key).agg(F.ceil(F.log2(F.count("*"))).alias("_tier"))
    tiered_lookup = materialize(key_tiers.join(lookup, key, "left"))
    matched = tiered_lookup.where(F.isnotnull("_matches")).drop("_tier")
    if estimate_size_bytes(matched) <= max_bytes:
        return facts.join(F.broadcast(matched), key, "left")
    tier_bytes = dict(
        tiered_lookup.groupBy("_tier").agg(_total_bytes(lookup.columns)).collect()
    )
    tiers = sorted(tier_bytes, reverse=True)
    cumulative_bytes = accumulate(map(tier_bytes.get, tiers))
    cutoff = next(
        (tier for tier, total in zip(tiers, cumulative_bytes) if total > max_bytes), 0
    )
    frequent_lookup = tiered_lookup.where(F.col("_tier") > cutoff).drop("_tier")
    rare_lookup = tiered_lookup.where(F.col("_tier") <= cutoff).drop("_tier")
    rare_facts = facts.join(F.broadcast(frequent_lookup.select(key)), key, "left_anti")
    hot = HotKeys({}) if 2**cutoff <= HOT_KEY_ROWS.get(spark) else None
    return facts.join(F.broadcast(frequent_lookup), key).unionByName(
        salted_join(rare_facts, rare_lookup, [key], "left", hot)
    )


class KeySet:
    """The non-null values of a single-column DataFrame, sized once for repeated membership tests.

    If the set fits the broadcast limit, the probe side is not shuffled; otherwise the join is
    salted. Duplicate keys never produce duplicate output rows.
    """

    def __init__(self, keys: DataFrame):
        self.keys = keys.dropna()
        size_bytes = estimate_size_bytes(self.keys)
        self.is_empty = size_bytes == 0
        self.is_small = size_bytes <= BROADCAST_BYTES.get(keys.sparkSession)

    def inside(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self._probe(df, key, "left_semi").select(*map(column, df.columns))

    def outside(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is null or not in the set."""
        return self._probe(df, key, "left_anti").select(*map(column, df.columns))

    def mark(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add a boolean column `flag_col` indicating whether each row's key is in the set."""
        is_member = F.col("_found").isNotNull().alias(flag_col)
        return self._probe(df, key, "left").select(*map(column, df.columns), is_member)

    def thin_out(self, df: DataFrame, key: str) -> DataFrame:
        """Filter to keys in the set if it can be broadcast, otherwise return `df` unchanged.

        Use this as a shuffle-free prefilter for input that a later join restricts anyway.
        """
        return self.inside(df, key) if self.is_small else df

    def _probe(self, df: DataFrame, key: str, how: str) -> DataFrame:
        keys = self.keys.toDF(key)
        if how == "left" or not self.is_small:
            keys = keys.distinct().withColumn("_found", F.lit(True))
        if self.is_small:
            return df.join(F.broadcast(keys), key, how)
        # Streaming keys cannot be counted up front, so salt all of them.
        hot = HotKeys({}, STREAMING_SALT_BUCKETS) if df.isStreaming else None
        return salted_join(df, keys, [key], how, hot)


def repeat_rows(df: DataFrame, count_col: str, *, spread: bool) -> DataFrame:
    """Undo a pre-aggregation by repeating each row `count_col` times, then drop that column.

    Set `spread` if a row may expand to more copies than one task should produce. The work is then
    split into batches and repartitioned across the cluster before the rows are exploded.
    """
    count = F.col(count_col)
    if spread:
        batch_size = HOT_KEY_ROWS.get(df.sparkSession)
        batches = df.where(count > 0).withColumn(
            "_made", F.explode(F.sequence(F.lit(0), count - 1, F.lit(batch_size)))
        )
        num_partitions = SHUFFLE_PARTITIONS.get(df.sparkSession)
        df = batches.repartition(num_partitions, *map(column, batches.columns))
        count = F.least(count - F.col("_made"), F.lit(batch_size))
    copies = F.explode(F.array_repeat(F.lit(True), count.cast("int")))
    return df.withColumn("_copy", copies).drop("_copy", "_made", count_col)
