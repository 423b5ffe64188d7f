"""Partition token sets into groups of similar sets, each stored with the union of its tokens.

Each set is assigned a leader by plurality vote: each of its smallest token hashes votes for the
lowest-novelty set that also has that hash among its smallest. A leader's followers are split into
blocks of bounded size. In each block, sets that match the leader form one group and the rest form
another. The matching groups of all blocks are already connected through the leader, so they form
one *family*, whose groups are never compared with each other.

The partitioning affects only the number of comparisons, not the final connected components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.llm.common.arrays import numpy_to_list_array, distinct, arrow_to_list_array
from govlake.llm.common.classes import EDGES_SCHEMA, spanning_edges
from govlake.llm.common.rows import settle
from govlake.llm.jaccard.sets import MEMBERS_SCHEMA, Members, Threshold
from govlake.operators.joins import join_dimension
from govlake.storage.scratch import materialize

MAX_GROUP_SETS = 256
MAX_GROUP_TOKENS = 1 << 18
_NUM_VOTES = 7
_BLOCK_BATCH_SIZE = 256


def group_similar_sets(
    token_sets: DataFrame, threshold: Threshold, group_sets: int
) -> DataFrame:
    """Return each ``group`` with its ``family``, ``members``, token ``union`` and internal ``links``.

    ``weight`` is the number of sets assigned to the group's leader.
    """
    assignments = _assign_blocks(materialize(_elect_leaders(token_sets)), group_sets)
    assigned_sets = join_dimension(assignments, token_sets, "node", ["size", "tokens"])
    blocks = assigned_sets.groupBy("family", "weight", "block").agg(
        F.collect_list(F.struct("guest", "node", "size", "tokens")).alias("seated")
    )

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_BATCH_SIZE):
                yield _build_group_batch(
                    batch.slice(start, _BLOCK_BATCH_SIZE), threshold
                )

    columns_ddl = f"members {MEMBERS_SCHEMA}, union array<long>, links {EDGES_SCHEMA}"
    return settle(
        blocks.mapInArrow(
            split_blocks, f"group long, family long, weight long, {columns_ddl}"
        )
    )


def _elect_leaders(token_sets: DataFrame) -> DataFrame:
    prefix_token = F.explode(F.slice("tokens", 1, _NUM_VOTES)).alias("token")
    node_tokens = token_sets.select("node", "size", "novelty", prefix_token)
    candidates = node_tokens.groupBy("token").agg(
        F.min(F.struct("novelty", "node")).alias("nominee")
    )
    votes = join_dimension(node_tokens, candidates, "token", ["nominee"])
    votes = votes.groupBy("node", "size").agg(F.collect_list("nominee").alias("votes"))
    votes_against = F.transform(
        "votes",
        lambda vote: F.struct(
            F.size(F.array_remove("votes", vote)), vote.alias("nominee")
        ),
    )
    return votes.select(
        "node", "size", F.array_min(votes_against).nominee.node.alias("leader")
    )


def _assign_blocks(followers: DataFrame, group_sets: int) -> DataFrame:
    """Assign each follower a ``block`` and replicate the leader to each of its blocks as a ``guest`` row."""
    blocks_needed = F.greatest(
        F.count("*") / group_sets, F.sum("size") / MAX_GROUP_TOKENS
    )
    leader_stats = followers.groupBy("leader").agg(
        F.count("*").alias("weight"), blocks_needed.alias("load")
    )
    salt = F.pmod(F.xxhash64("node"), F.ceil("load"))
    with_stats = join_dimension(followers, leader_stats, "leader", ["weight", "load"])
    id_cols = F.xxhash64("leader").alias("family"), F.xxhash64("leader", salt).alias(
        "block"
    )
    follower_and_leader = F.array(
        F.struct(F.col("node"), F.lit(False).alias("guest")),
        F.struct(F.col("leader").alias("node"), F.lit(True).alias("guest")),
    )
    return with_stats.select(
        *id_cols, "weight", F.inline(follower_and_leader)
    ).distinct()


def _build_group_batch(blocks: pa.RecordBatch, threshold: Threshold) -> pa.RecordBatch:
    records = []
    for row, block_sets in zip(
        blocks.drop_columns("seated").to_pylist(), blocks["seated"]
    ):
        block_members = Members.read(block_sets.values)
        is_leader_copy = block_sets.values.field("guest").to_numpy(zero_copy_only=False)
        adjacency = block_members.links(
            block_members, distinct(block_members.tokens), threshold
        )
        edges = spanning_edges(block_members.nodes, *np.nonzero(adjacency))
        matches_leader = adjacency[is_leader_copy.argmax()]
        for group_id, family_id, mask in (
            (row["block"], row["family"], matches_leader & ~is_leader_copy),
            (~row["block"], ~row["block"], ~matches_leader),
        ):
            if mask.any():
                members = block_members.only(mask)
                union = distinct(members.tokens)
                records.append(
                    (group_id, family_id, row["weight"], members.write(), union, edges)
                )
                edges = edges[:0]
    *scalar_cols, members, unions, edges = zip(*records)
    return pa.record_batch(
        [
            *map(pa.array, scalar_cols),
            arrow_to_list_array(members),
            numpy_to_list_array(unions),
            arrow_to_list_array(edges),
        ],
        ["group", "family", "weight", "members", "union", "links"],
    )
