"""Skew handling must change how work is distributed without changing the results."""

import pytest
from pyspark.sql import functions as F

from chartmill.operators.skew import (
    KeySet,
    find_hot_keys,
    lookup_join,
    repeat_rows,
    salted_join,
    tiered_join,
)
from chartmill.settings import BROADCAST_BYTES
from tests.comparison import assert_same_rows, get_physical_plan
from tests.sessions import session_settings


@pytest.fixture
def facts(spark):
    rows = [("hot", n) for n in range(300)] + [("copy", 0)] * 300 + [(None, 1)] * 40
    return spark.createDataFrame(
        [*rows, ("cold", 2), ("unknown", 3)], "key string, value int"
    )


@pytest.fixture
def lookup(spark):
    rows = [
        ("hot", "a"),
        ("hot", "b"),
        ("copy", "c"),
        ("cold", "d"),
        ("unused", "e"),
        (None, "f"),
    ]
    return spark.createDataFrame(rows, "key string, name string")


def get_largest_partition_fraction(df):
    sizes = (
        df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    return max(size for _, size in sizes) / sum(size for _, size in sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(as_if_huge, facts, lookup, how):
    assert_same_rows(
        salted_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize("key", ["hot", "copy"])
@pytest.mark.usefixtures("as_if_huge", "small_partitions")
def test_salted_join_distributes_hot_key_even_with_duplicate_rows(facts, lookup, key):
    hot_key_df = facts.where(F.col("key") == key).repartition(32)
    assert get_largest_partition_fraction(hot_key_df.join(lookup, "key")) == 1
    assert (
        get_largest_partition_fraction(salted_join(hot_key_df, lookup, ["key"])) < 0.35
    )


def test_salted_join_recovers_from_lost_shuffle_files(
    spark, as_if_huge, small_partitions, facts, lookup
):
    joined_rdd = salted_join(facts.repartition(5, "value"), lookup, ["key"]).rdd
    first_half = spark.sparkContext.runJob(joined_rdd, list, [0, 1, 2, 3])
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    second_half = spark.sparkContext.runJob(joined_rdd, list, [4, 5, 6, 7])
    assert_same_rows(first_half + second_half, facts.join(lookup, "key"))


def test_find_hot_keys_returns_only_keys_above_threshold(as_if_huge, facts):
    assert len(find_hot_keys(facts, "key").slices) == 3
    assert not find_hot_keys(facts.distinct(), "key", "value")


def test_salted_join_rejects_full_outer_join(facts, lookup):
    with pytest.raises(ValueError):
        salted_join(facts, lookup, ["key"], "full")


@pytest.mark.parametrize(("limit", "broadcasts"), [("100", False), ("10000", True)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, as_if_huge, facts, lookup, limit, broadcasts
):
    with session_settings(spark, {BROADCAST_BYTES.key: limit}):
        keys = KeySet(lookup.select("key"))
        is_known = F.coalesce(F.col("key").isin("hot", "copy", "cold"), F.lit(False))
        for result, expected in (
            (lookup_join(facts, lookup, ["key"]), facts.join(lookup, "key")),
            (keys.inside(facts, "key"), facts.where(is_known)),
            (keys.outside(facts, "key"), facts.where(~is_known)),
            (keys.mark(facts, "key", "known"), facts.withColumn("known", is_known)),
        ):
            assert ("Broadcast" in get_physical_plan(result)) == broadcasts
            assert_same_rows(result, expected)


@pytest.mark.parametrize("limit", ["0", "250", "450", "10000"])
def test_tiered_join_matches_plain_left_join(spark, as_if_huge, facts, lookup, limit):
    lookup = lookup.union(spark.range(9).selectExpr("string(id)", "'unused'"))
    with session_settings(spark, {BROADCAST_BYTES.key: limit}):
        assert_same_rows(
            tiered_join(facts, lookup, "key"), facts.join(lookup, "key", "left")
        )


@pytest.mark.parametrize("spread", [False, True])
def test_repeat_rows(spark, as_if_huge, spread):
    copies = {"none": 0, "one": 1, "one lot": 12, "one more": 13, None: 1000}
    df = spark.createDataFrame(list(copies.items()), "name string, copies long")
    expected = [(name,) for name, count in copies.items() for _ in range(count)]
    assert_same_rows(repeat_rows(df, "copies", spread=spread), expected)


def test_repeat_rows_distributes_copies_across_partitions(spark, as_if_huge):
    df = spark.createDataFrame([("x", 5000)], "name string, copies long")
    assert get_largest_partition_fraction(repeat_rows(df, "copies", spread=True)) < 0.25
