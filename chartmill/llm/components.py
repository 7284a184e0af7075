"""Merge linked document groups into connected components in a small number of iterations."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.llm.batches import Batches, map_batches
from chartmill.llm.corpus import materialize
from chartmill.operators.skew import lookup_join

# The last few edges would need as many iterations as all the rest, so a single task resolves them.
MAX_LEFTOVER_LINKS = 100_000


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each linked node's leader: the lowest-hash node among itself and its neighbours."""
    min_endpoint = F.least(
        *(F.struct(F.xxhash64(c, F.lit(seed)), F.col(c).alias("id")) for c in "ab")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _finish(batches: Batches) -> Batches:
    """Assign one leader per connected component in memory, using hooking and pointer jumping."""
    edges = [np.stack([batch[c].to_numpy() for c in "ab"]) for batch in batches]
    if not edges:
        return
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(0), endpoints.min(0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    yield pa.record_batch({"node": nodes, "leader": nodes[parents]})


def _replace_with_leaders(rows: DataFrame, name: str, leaders: DataFrame) -> DataFrame:
    joined = lookup_join(rows, leaders.toDF(name, "leader"), [name], "left")
    return joined.withColumn(name, F.coalesce("leader", name)).select(rows.columns)


def merge_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel each member's `component` so components connected by `edges` (`a`, `b`) share an ID.

    Each iteration contracts every node into its leader, which resolves star graphs immediately and
    shrinks any graph by a constant factor.
    """
    for seed in count():
        leaders = materialize(_find_leaders(edges, seed))
        members = _replace_with_leaders(members, "component", leaders)
        edges = materialize(
            _replace_with_leaders(
                _replace_with_leaders(edges, "a", leaders), "b", leaders
            )
            .where("a != b")
            .distinct()
        )
        edge_count = edges.count()
        if 0 < edge_count <= MAX_LEFTOVER_LINKS:
            leaders = materialize(
                map_batches(edges.coalesce(1), _finish, leaders.schema)
            )
            members = _replace_with_leaders(members, "component", leaders)
        members = materialize(members)
        if edge_count <= MAX_LEFTOVER_LINKS:
            return members
