"""Cluster and deduplicate near-duplicate documents by Jaccard similarity of their word shingles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.llm.common.classes import with_connected_components
from govlake.llm.common.rows import digest, pack_rows, settle, unpack_rows, encode_utf8
from govlake.llm.jaccard.groups import MAX_GROUP_SETS, group_similar_sets
from govlake.llm.jaccard.matrix import find_cross_family_edges
from govlake.llm.jaccard.screening import build_token_sets
from govlake.llm.jaccard.sets import Threshold
from govlake.operators.dedupe import first_per_key
from govlake.operators.joins import join_dimension
from govlake.storage.scratch import ScratchScope, materialize


def link_near_duplicates(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 75,
    group_sets: int = MAX_GROUP_SETS,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest integer key in the connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document becomes a set of distinct
    ``width``-word shingles, or a single shingle if it has fewer words. Two documents are linked if
    their Jaccard similarity is at least ``percent`` percent. The join is exact except for 64-bit
    shingle hash collisions, and ``group_sets`` does not affect the result.

    Null, empty and blank texts have no shingles and no links. Rows with a null key are linked as
    usual, and ``component_id`` is null if every key in the component is null. Each input row
    produces one output row, including duplicates, and texts are never truncated. Empty input gives
    empty output. Output columns overwrite input columns of the same name.
    """
    components = _find_components(
        documents, key, text, width, Threshold(percent), group_sets
    )
    joined = join_dimension(
        _with_nodes(documents, key, text), components, "node", ["size", "component_id"]
    )
    component_id = F.when(F.col("size") > 0, F.col("component_id")).otherwise(
        F.col("id")
    )
    return unpack_rows(joined, n_shingles=F.col("size"), component_id=component_id)


def drop_near_duplicates(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 75,
) -> DataFrame:
    """Keep the row with the smallest key in each component, as defined by ``link_near_duplicates``.

    Exactly one row per component is kept, even with null or duplicate keys. Rows without words
    belong to no component and are all kept.
    """
    components = _find_components(
        documents, key, text, width, Threshold(percent), MAX_GROUP_SETS
    )
    representatives = first_per_key(
        components.where("size > 0"), ["component"], [F.asc_nulls_last("id"), "node"]
    )
    # Both steps are keyed by node, so the texts are shuffled only once, after map-side deduplication.
    distinct_docs = first_per_key(
        _with_nodes(documents, key, text), ["node"], [F.asc_nulls_last("id")]
    )
    deduplicated = distinct_docs.join(settle(representatives.select("node")), "node")
    blank_docs = documents.where(
        ~F.coalesce(text, F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    )
    return unpack_rows(deduplicated).union(blank_docs)


def _find_components(
    documents: DataFrame,
    key: str,
    text: str,
    width: int,
    threshold: Threshold,
    group_sets: int,
) -> DataFrame:
    """Return one row per distinct text, with its shingle count and connected component."""
    if not 0 < threshold.percent <= 100:
        raise ValueError("The threshold must be above 0 and at most 100 percent.")
    texts = documents.select(
        F.col(key).cast("long").alias("id"), encode_utf8(text).alias("text")
    )
    # Token tables are larger than the corpus, so delete each one as soon as it is no longer needed.
    with ScratchScope() as screening_scope:
        token_sets = build_token_sets(texts, width, threshold)
    nodes = materialize(token_sets.select("node", "id", "size"))
    with ScratchScope() as matching_scope:
        groups = group_similar_sets(
            token_sets.where(F.size("tokens") > 0), threshold, group_sets
        )
        screening_scope.remove()
        edges = groups.select(F.inline("links")).union(
            find_cross_family_edges(groups, threshold)
        )
    materialized_edges = settle(edges)
    matching_scope.remove()
    return with_connected_components(nodes, materialized_edges)


def _with_nodes(documents: DataFrame, key: str, text: str) -> DataFrame:
    return pack_rows(
        documents, id=F.col(key).cast("long"), node=digest(encode_utf8(text))
    )
