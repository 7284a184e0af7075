"""Tests comparing the generic operators with brute-force results on small random inputs."""

import random
from collections import Counter, defaultdict
from itertools import chain, combinations, product

import pytest
from pyspark.sql import functions as F

from chartmill.operators.baskets import (
    count_co_occurrences,
    collect_baskets,
    find_frequent_itemsets,
)
from chartmill.operators.graphs import connected_components, shortest_paths_to_goals
from chartmill.operators.ranking import number_rows
from chartmill.operators.tables import get_latest_per_key
from tests.comparison import assert_same_rows


def test_latest_per_key_breaks_ties_by_code_point_with_null_lowest(spark):
    rows = [("a", "z", 1), ("a", None, 2), ("b", "\uffee", 1), ("b", "🙂", 1)]
    rows += [("c", None, 1), ("c", "", 1)]
    df = spark.createDataFrame(rows * 2, "key string, `odd.name` string, time int")
    latest_df = get_latest_per_key(df, "key", ["time"])
    expected = [("a", None, 2), ("b", "🙂", 1), ("c", "", 1)]
    assert_same_rows(latest_df, expected)
    assert_same_rows(get_latest_per_key(latest_df, "key", ["time"]), expected)


def test_number_rows_across_range_partitions(spark, small_partitions):
    rng = random.Random(2)
    rows = [(rng.choice("aab"), rng.randrange(4), n) for n in range(300)]
    df = spark.createDataFrame(rows, "kind string, score int, name int")
    ranked = sorted(rows, key=lambda row: -row[1])
    expected = [
        (*row, row_number)
        for kind in "ab"
        for row_number, row in enumerate((row for row in ranked if row[0] == kind), 1)
    ]
    assert_same_rows(
        number_rows(df, "kind", [F.desc("score"), F.col("name")], "n"), expected
    )


def generate_random_baskets(seed, items):
    rng = random.Random(seed)
    sizes = [0, 1, 1, *[2, 3, 4] * 12, *[len(items) - 1] * 2, len(items)]
    return [sorted(rng.sample(items, size)) for size in sizes]


@pytest.mark.parametrize(("right", "min_count"), [("one", 1), ("one", 5), ("other", 5)])
def test_co_occurrences_with_wide_and_tiled_baskets(spark, right, min_count):
    sides = {
        "one": generate_random_baskets(3, "abcdefghij"),
        "other": generate_random_baskets(4, "abcuvwxyz"),
    }
    rows = [(str(n), *arrays) for n, arrays in enumerate(zip(*sides.values()))]
    baskets = spark.createDataFrame(
        [*rows, ("null", None, None)],
        "basket string, one array<string>, other array<string>",
    )
    item_counts = {name: Counter(chain(*side)) for name, side in sides.items()}
    pair_counts = Counter(
        pair for row in zip(sides["one"], sides[right]) for pair in product(*row)
    )
    expected = [
        (a, b, count, item_counts["one"][a], item_counts[right][b])
        for (a, b), count in pair_counts.items()
        if count >= min_count and (right != "one" or a < b)
    ]
    assert_same_rows(
        count_co_occurrences(baskets, "one", right, min_count, tile_items=3), expected
    )


def test_large_basket_is_counted_without_generating_all_pairs(spark):
    large_df = spark.range(1).select(
        F.lit("huge"), F.sequence(F.lit(0), F.lit(200_000))
    )
    small_df = spark.createDataFrame(
        [(str(n), [1, 2]) for n in range(4)], ["basket", "i"]
    )
    assert_same_rows(
        count_co_occurrences(small_df.union(large_df), "i", "i", 5), [(1, 2, 5, 5, 5)]
    )


def test_collect_baskets_drops_infrequent_items_and_keeps_empty_baskets(spark):
    items_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "c"), (4, None)]
    )
    expected = [(1, ["a"]), (2, ["a"]), (3, []), (4, [])]
    assert_same_rows(collect_baskets(items_df, "_1", "_2", 2), expected)


def test_frequent_itemsets(spark):
    baskets = generate_random_baskets(5, "abcdefgh")
    support = Counter(
        s for b in baskets for size in range(1, 9) for s in combinations(b, size)
    )
    df = spark.createDataFrame([(basket,) for basket in baskets], "items array<string>")
    assert_same_rows(
        find_frequent_itemsets(df, 4), [row for row in support.items() if row[1] >= 4]
    )


def compute_shortest_distances(start, edges, stop_nodes=()):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances, frontier, hops = {}, adjacency[start], 1
    while frontier:
        distances.update(dict.fromkeys(frontier, hops))
        frontier = {
            t for s in frontier if s not in stop_nodes for t in adjacency[s]
        } - set(distances)
        hops += 1
    return distances


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(6)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(200, n) for n in range(201, 240)]
        + [(250, 250)]
    )
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    undirected = edges + [(b, a) for a, b in edges]
    reachable = {
        node: compute_shortest_distances(node, undirected) for node, _ in undirected
    }
    expected = [
        (node, min(component), len(component)) for node, component in reachable.items()
    ]
    assert_same_rows(connected_components(spark.createDataFrame(edges)), expected)


def test_shortest_paths_to_goals_with_chains_branches_and_cycles(spark):
    rng = random.Random(7)
    edges = [(n, n + 1) for n in range(33)] + [(40, 41), (41, 40)]
    edges += [(rng.randrange(50, 90), rng.randrange(50, 90)) for _ in range(60)]
    goals = {33, 55, 60, 65}
    rows = [(source, target, target in goals) for source, target in edges]
    df = spark.createDataFrame(rows, ["source", "target", "is_goal"])
    expected = [
        (source, target, hops)
        for source in {source for source, _ in edges}
        for target, hops in compute_shortest_distances(source, edges, goals).items()
        if target in goals
    ]
    assert_same_rows(shortest_paths_to_goals(df), expected)
