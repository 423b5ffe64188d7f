"""Group rows into connected components using edges between their contents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.operators.graph import connected_components
from govlake.operators.joins import join_dimension
from govlake.storage.scratch import materialize

EDGES_SCHEMA = "array<struct<source: binary, target: binary>>"


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a fully path-compressed union-find forest and return each node's new root."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def spanning_edges(
    nodes: pa.Array, left: np.ndarray, right: np.ndarray
) -> pa.StructArray:
    """Reduce the given pairs to at most one outgoing edge per node, preserving connectivity."""
    roots = union_components(np.arange(len(nodes)), left, right)
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    endpoints = [nodes.take(non_roots), nodes.take(roots[non_roots])]
    return pa.StructArray.from_arrays(endpoints, ["source", "target"])


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label distinct ``node``s by connected component, given ``source`` to ``target`` edges.

    ``component`` is a representative node, and ``component_id`` is the component's minimum ``id``.
    """
    labelled = join_dimension(nodes, connected_components(edges), "node", ["component"])
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    min_ids = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    return join_dimension(labelled, min_ids, "component", ["component_id"])
