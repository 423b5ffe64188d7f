"""Find edges between groups using a token-group matrix (Li, Yu and Koudas, "LES3", 2021).

The matrix records which groups contain each token. A set's overlap with a group's token union is an
upper bound on its overlap with any member, so members are compared only with sets whose bound meets
the threshold. The matrix is sparse and stored as a DataFrame. Bounds are computed only for groups
that share one of the set's rarest tokens, which any group with a matching member must do.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.llm.common.arrays import (
    numpy_to_list_array,
    distinct,
    search_sorted,
    arrow_to_list_array,
    concat_ranges,
)
from govlake.llm.common.classes import spanning_edges
from govlake.llm.common.rows import settle
from govlake.llm.jaccard.sets import MEMBERS_SCHEMA, Members, Threshold
from govlake.operators.joins import join_dimension


def find_cross_family_edges(groups: DataFrame, threshold: Threshold) -> DataFrame:
    """Return (``source``, ``target``) edges that connect all matching sets from different families."""
    pruned = settle(
        _prune_groups(groups, settle(_find_shared_tokens(groups)), threshold)
    )
    candidates = join_dimension(
        _find_candidate_groups(pruned),
        pruned,
        "query",
        {"queries": "members"},
        dimension_key="group",
    )
    filtered = _filter_candidates(
        join_dimension(candidates, pruned, "group", ["union"]), threshold
    )
    return _verify_candidates(
        join_dimension(filtered, pruned, "group", ["union", "members"]), threshold
    )


def _find_shared_tokens(groups: DataFrame) -> DataFrame:
    """Return each group's sorted ``shared`` tokens, with the number of groups containing each token."""
    group_tokens = groups.select("group", F.explode("union").alias("token"))
    token_counts = settle(group_tokens.groupBy("token").count().where("count > 1"))
    shared = F.sort_array(F.collect_list(F.struct("token", "count"))).alias("shared")
    return (
        join_dimension(group_tokens, token_counts, "token", ["count"], how="inner")
        .groupBy("group")
        .agg(shared)
    )


def _prune_groups(
    groups: DataFrame, shared_tokens: DataFrame, threshold: Threshold
) -> DataFrame:
    """Drop the members and tokens that cannot contribute to a match with another group.

    ``probes`` holds each member's rarest tokens, one more than a matching set can be missing (prefix
    filtering). Tokens unique to the group are rarest, so a member with enough of them needs no probe.
    """

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for row_idx, (member_list, shared) in enumerate(
                zip(batch["members"], batch["shared"])
            ):
                members = Members.read(member_list.values)
                is_shared, shared_idx = search_sorted(
                    shared.values.field("token").to_numpy(), members.tokens
                )
                num_probes = (
                    members.counts(is_shared)
                    - threshold.least_overlap(members.sizes)
                    + 1
                )
                if num_probes.max() > 0:
                    tokens = members.tokens[is_shared]
                    owners = members.owners[is_shared]
                    by_frequency = np.lexsort(
                        (shared.values.field("count").to_numpy()[shared_idx], owners)
                    )
                    probes = tokens[by_frequency][
                        concat_ranges(0, members.counts(is_shared)) < num_probes[owners]
                    ]
                    members = Members(
                        members.nodes, members.sizes, tokens, owners
                    ).only(num_probes > 0)
                    records.append(
                        (
                            row_idx,
                            members.write(),
                            distinct(members.tokens),
                            distinct(probes),
                        )
                    )
            if records:
                row_indices, members, unions, probes = zip(*records)
                metadata = batch.select(["group", "family", "weight"]).take(
                    list(row_indices)
                )
                yield pa.record_batch(
                    [
                        *metadata.columns,
                        arrow_to_list_array(members),
                        numpy_to_list_array(unions),
                        numpy_to_list_array(probes),
                    ],
                    [*metadata.column_names, "members", "union", "probes"],
                )

    joined = join_dimension(
        groups.drop("union", "links"), shared_tokens, "group", ["shared"], how="inner"
    )
    columns_ddl = f"members {MEMBERS_SCHEMA}, union array<long>, probes array<long>"
    return joined.mapInArrow(
        prune_partition, f"group long, family long, weight long, {columns_ddl}"
    )


def _find_candidate_groups(groups: DataFrame) -> DataFrame:
    """Return the candidate (``query``, ``group``) pairs whose overlap bound must be checked.

    The lower-weight family is the query side, to avoid shuffling the members of large groups.
    """
    probes = groups.select(
        "group", "family", "weight", F.explode("probes").alias("token")
    )
    family_tokens = probes.drop("group").distinct()
    pairs = join_dimension(
        probes,
        family_tokens,
        "token",
        {"other": "family", "heavier": "weight"},
        how="inner",
    )
    pairs = pairs.where(F.array("weight", "family") < F.array("heavier", "other"))
    candidates = pairs.select(
        F.col("group").alias("query"), F.col("other").alias("family")
    ).distinct()
    return join_dimension(candidates, groups, "family", ["group"]).drop("family")


def _filter_candidates(candidates: DataFrame, threshold: Threshold) -> DataFrame:
    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, (query_list, union) in enumerate(
                zip(batch["queries"], batch["union"])
            ):
                queries = Members.read(query_list.values)
                max_overlap = queries.counts(
                    search_sorted(union.values.to_numpy(), queries.tokens)[0]
                )
                is_candidate = max_overlap >= threshold.least_overlap(queries.sizes)
                if is_candidate.any():
                    filtered = arrow_to_list_array([queries.only(is_candidate).write()])
                    yield pa.record_batch(
                        {"group": batch["group"].slice(row_idx, 1), "queries": filtered}
                    )

    return candidates.mapInArrow(
        filter_partition, f"group long, queries {MEMBERS_SCHEMA}"
    )


def _verify_candidates(candidates: DataFrame, threshold: Threshold) -> DataFrame:
    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_list, member_list, union in zip(
                batch["queries"], batch["members"], batch["union"]
            ):
                queries = Members.read(query_list.values)
                members = Members.read(member_list.values)
                query_idx, member_idx = np.nonzero(
                    queries.links(members, union.values.to_numpy(), threshold)
                )
                nodes = pa.concat_arrays([members.nodes, queries.nodes])
                edges = spanning_edges(nodes, member_idx, query_idx + len(members))
                yield pa.RecordBatch.from_struct_array(edges)

    return candidates.mapInArrow(verify_partition, "source binary, target binary")
