"""Graph algorithms using iterative joins. Edges have ``source`` and ``target`` of the same type.

Each iteration materializes its new rows to scratch storage. This truncates the query plan and
limits recomputation after an executor failure to one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.operators.joins import join_dimension
from govlake.operators.salting import Salting
from govlake.storage.scratch import materialize


def reachable_pairs(edges: DataFrame) -> DataFrame:
    """Return the transitive closure with the minimum ``hops`` per pair, excluding self-pairs.

    A shortest path longer than n hops has a prefix of exactly n hops. Extending only those prefixes
    with the known paths doubles the depth per iteration and constructs each path only once.
    """
    paths = new_paths = materialize(_one_hop_paths(edges))
    depth = 1
    while not (frontier := new_paths.where(F.col("hops") == depth)).isEmpty():
        new_paths = _extend_paths(frontier, paths, known=paths)
        paths, depth = paths.union(new_paths), 2 * depth
    return paths


def reachable_from(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the ``reachable_pairs`` whose ``source`` is in ``sources``, which must be distinct.

    This takes one iteration per hop, but never computes pairs for other source nodes.
    """
    one_hop = materialize(_one_hop_paths(edges))
    paths = frontier = materialize(
        join_dimension(one_hop, sources, "source", [], how="inner")
    )
    while not frontier.isEmpty():
        frontier = _extend_paths(frontier, one_hop, known=paths)
        paths = paths.union(frontier)
    return paths


def _one_hop_paths(edges: DataFrame) -> DataFrame:
    return _drop_self_loops(edges).distinct().withColumn("hops", F.lit(1))


def _extend_paths(
    prefixes: DataFrame, suffixes: DataFrame, known: DataFrame
) -> DataFrame:
    """Join path prefixes to suffixes and return the minimum hops for each pair not in ``known``."""
    prefixes = prefixes.selectExpr("source", "target AS via", "hops AS before")
    suffixes = suffixes.withColumnRenamed("source", "via")
    salting = Salting.measure(prefixes, "via", spread_by=["source"], partners=suffixes)
    joined = join_dimension(
        prefixes, suffixes, "via", ["target", "hops"], salting=salting, how="inner"
    )
    endpoints = ["source", "target"]
    shortest = joined.groupBy(*endpoints).agg(F.expr("min(before + hops) AS hops"))
    return materialize(
        shortest.where("source != target").join(known, endpoints, "left_anti")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another with a representative node of its ``component``.

    Each iteration merges every node into its minimum-hash neighbour, which shrinks the graph by a
    constant factor on average (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    remaining_edges = materialize(_to_undirected(edges))
    mappings = []
    for iteration in count():
        # A hub adopts its minimum-hash leaf in one iteration. Reusing the seed for a second
        # iteration lets all of its other leaves merge into the same node.
        mapping = _min_hash_neighbours(remaining_edges, seed=iteration // 2)
        mappings.append(mapping)
        contracted = remaining_edges
        for endpoint in ("source", "target"):
            contracted = join_dimension(
                contracted,
                mapping,
                endpoint,
                {f"new_{endpoint}": "component"},
                dimension_key="node",
            )
        remaining_edges = materialize(
            _to_undirected(
                contracted.selectExpr("new_source AS source", "new_target AS target")
            )
        )
        if remaining_edges.isEmpty():
            break
    labels = mappings.pop()
    for previous_mapping in reversed(mappings):
        joined = join_dimension(
            previous_mapping,
            labels,
            "component",
            {"last": "component"},
            dimension_key="node",
        )
        labels = joined.selectExpr("node", "coalesce(last, component) AS component")
    return labels


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.select("source", "target").where("source != target")


def _to_undirected(edges: DataFrame) -> DataFrame:
    sorted_endpoints = [
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    ]
    return _drop_self_loops(edges).selectExpr(*sorted_endpoints).distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    source, target = (
        f"struct(xxhash64({endpoint}, {seed}) AS rank, {endpoint} AS id)"
        for endpoint in ("source", "target")
    )
    candidates = edges.selectExpr(
        "explode(array(source, target)) AS node", f"least({source}, {target}) AS offer"
    )
    return candidates.groupBy("node").agg(F.expr("min(offer).id AS component"))
