"""Graph algorithms that handle arbitrary depth in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.operators.skew import find_hot_keys, salted_join
from chartmill.session import materialize


def _priority(node_col: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(node_col, F.lit(seed)).alias("hash"), F.col(node_col).alias("node")
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `component` and component `size`.

    The component ID is its smallest node. Each iteration merges every node into its lowest-hash
    neighbour, which shrinks the graph by a constant factor regardless of topology (randomised
    contraction, Boegeholz et al. 2020). Fully contracted components drop out of later iterations.
    """
    directed = edge_list.toDF("node", "neighbour")
    edges = materialize(directed.union(directed.select("neighbour", "node")).distinct())
    merges: list[DataFrame] = []
    while not merges or not edges.isEmpty():
        min_priority = F.least(
            _priority("node", len(merges)), _priority("neighbour", len(merges))
        )
        leaders = edges.groupBy("node").agg(F.min(min_priority)["node"].alias("leader"))
        merges.append(leaders)
        hubs = find_hot_keys(edges, "node")
        joined = salted_join(edges, leaders, ["node"], hot=hubs)
        edges = materialize(
            salted_join(
                joined,
                leaders.toDF("neighbour", "neighbour_leader"),
                ["neighbour"],
                hot=hubs,
            )
            .select(
                F.col("leader").alias("node"),
                F.col("neighbour_leader").alias("neighbour"),
            )
            .where(F.col("node") != F.col("neighbour"))
            .distinct()
        )
    roots = merges.pop().toDF("node", "root")
    for leaders in reversed(merges):
        resolved = leaders.join(roots.toDF("leader", "root"), "leader", "left")
        roots = resolved.select("node", F.coalesce("root", "leader").alias("root"))
    roots = materialize(roots)
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(roots, components, ["root"]).drop("root")


def shortest_paths_to_goals(edges: DataFrame) -> DataFrame:
    """Return the minimum `hops` from each `source` to every reachable goal node (`target`).

    `edges` has `source`, `target` and `is_goal`, which applies to the target. A path ends at the
    first goal it reaches. Each iteration doubles the length of the open paths and keeps only open
    paths of exactly that length, so a chain needs space linear in its length.
    """
    paths = materialize(edges.distinct().withColumn("hops", F.lit(1)))
    open_length = 1
    # Any longer shortest path would have a suffix of exactly `open_length` hops ending at a goal.
    while not paths.where(F.col("is_goal") & (F.col("hops") == open_length)).isEmpty():
        open_paths = paths.where(~F.col("is_goal")).select(
            "source", F.col("target").alias("via")
        )
        suffixes = paths.withColumnRenamed("source", "via")
        extended = open_paths.join(suffixes, "via").withColumn(
            "hops", F.col("hops") + open_length
        )
        paths = materialize(
            paths.where("is_goal")
            .unionByName(extended.drop("via"))
            .groupBy("source", "target", "is_goal")
            .agg(F.min("hops").alias("hops"))
        )
        open_length *= 2
    return paths.where("is_goal").drop("is_goal")
