"""Executor-side functions for indexing vectors and running similarity search within a tile."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from govlake.llm.common.arrays import (
    distinct,
    flatten_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from govlake.llm.common.classes import union_components
from govlake.llm.embeddings.quantizer import Quantizer

_ROW_BATCH_SIZE = 512
_VALUE_BATCH_SIZE = 1 << 20


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """L2-normalize finite, non-zero vectors, then zero-pad or truncate them to ``dim``.

    Truncation never increases the distance between vectors, so one index supports any dimension.
    """
    values, lengths = flatten_list_array(vectors)
    starts = lengths_to_offsets(lengths)[:-1]
    rows = segment_ids(lengths)
    columns = concat_ranges(0, lengths)
    values = (
        values.astype(np.float64) / np.maximum.reduceat(np.abs(values), starts)[rows]
    )
    values /= np.sqrt(np.add.reduceat(values**2, starts))[rows]
    normalized = np.zeros((len(lengths), dim), np.float32)
    in_bounds = columns < dim
    normalized[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return normalized


def index_batch(
    batch: pa.RecordBatch, quantizer: Quantizer, radius: float, margin: float
) -> Iterator[pa.RecordBatch]:
    """Append ``home`` (list ID), ``codes``, ``floor`` (minimum score) and ``probes`` (lists to search)."""
    for start in range(0, len(batch), _ROW_BATCH_SIZE):
        chunk = batch.slice(start, _ROW_BATCH_SIZE)
        normalized = normalize_vectors(chunk["vector"], quantizer.width)
        list_ids, codes, min_scores = quantizer.encode(normalized, radius)
        probe_mask = quantizer.probes(normalized, list_ids, margin)
        offsets = pa.array(lengths_to_offsets(probe_mask.sum(axis=1)), pa.int32())
        probes = pa.ListArray.from_arrays(
            offsets, np.nonzero(probe_mask)[1].astype(np.int32)
        )
        index_columns = [
            list_ids.astype(np.int32),
            pa.array(map(bytes, codes)),
            min_scores.astype(float),
            probes,
        ]
        column_names = [*chunk.column_names, "home", "codes", "floor", "probes"]
        yield pa.record_batch([*chunk.columns, *index_columns], column_names)


def search_tile(
    queries: pa.Table, members: pa.Table, quantizer: Quantizer, threshold: float
) -> pa.Table:
    """Return each matched ``node`` with its ``linked`` row count and component ``root`` in this tile.

    A pair is evaluated only when the query is the smaller node, so it is found in at most one tile.
    """
    sides = [
        side.select(["node", "copies"]) for side in (members, queries) if len(side)
    ]
    nodes, copies = pa.concat_tables(sides).columns
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    if len(sides) == 2:
        ranks = np.unique(nodes.to_numpy(), return_inverse=True)[1]
        vectors = np.concatenate(
            [_rescale_vectors(members["vector"]), _rescale_vectors(queries["vector"])]
        )
        weights = copies.to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        for member_idx, query_idx in _iter_candidates(
            queries, members, quantizer, vectors.shape[1]
        ):
            is_ordered = ranks[query_idx + len(members)] < ranks[member_idx]
            member_idx = member_idx[is_ordered]
            query_idx = query_idx[is_ordered] + len(members)
            dot_products = np.einsum(
                "ij,ij->i", vectors[member_idx], vectors[query_idx]
            )
            is_match = (
                dot_products / (norms[member_idx] * norms[query_idx]) >= threshold
            )
            member_idx = member_idx[is_match]
            query_idx = query_idx[is_match]
            np.add.at(link_counts, member_idx, weights[query_idx])
            np.add.at(link_counts, query_idx, weights[member_idx])
            roots = union_components(roots, member_idx, query_idx)
    matched = np.flatnonzero(link_counts)
    return pa.table(
        {
            "node": nodes.take(matched),
            "linked": link_counts[matched],
            "root": nodes.take(roots[matched]),
        }
    )


def _iter_candidates(
    queries: pa.Table, members: pa.Table, quantizer: Quantizer, dim: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (member, query) index pairs that pass the PQ score filter, in batches of bounded size."""
    normalized = normalize_vectors(queries["vector"], quantizer.width)
    probes, counts = flatten_list_array(queries["probes"])
    query_rows = segment_ids(counts)
    list_ids = members["home"].to_numpy()
    min_scores = members["floor"].to_numpy()
    codes = np.frombuffer(b"".join(members["codes"].to_pylist()), np.uint8).reshape(
        len(list_ids), -1
    )
    max_pairs = max(_VALUE_BATCH_SIZE // dim, 1)
    for list_id in distinct(list_ids):
        list_members = np.flatnonzero(list_ids == list_id)
        list_queries = query_rows[probes == list_id]
        for start in range(0, len(list_queries), _ROW_BATCH_SIZE):
            query_batch = list_queries[start : start + _ROW_BATCH_SIZE]
            scores = quantizer.scores(
                normalized[query_batch], list_id, codes[list_members]
            )
            member_idx, query_idx = np.nonzero(scores >= min_scores[list_members, None])
            for i in range(0, len(member_idx), max_pairs):
                yield list_members[member_idx[i : i + max_pairs]], query_batch[
                    query_idx[i : i + max_pairs]
                ]


def _rescale_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """Cast same-dimension vectors to float64 and scale them near unit norm losslessly, by powers of two."""
    matrix = flatten_list_array(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
