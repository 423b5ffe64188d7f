"""Sample a training mix in which each source has its target size.

Each source's rows are hashed into blocks of roughly equal size, so even the largest source is
spread across all tasks. A source's quota is its blocks, repeated once per epoch until the target is
reached. A binary tree splits the quotas across shards, and each shard takes a disjoint range of a
permutation of the source's blocks. The plan is computed on one row per block and then joined back
to the input rows.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from govlake.llm.common.rows import pack_rows, unpack_rows
from govlake.llm.mixing.splitting import split_quotas
from govlake.llm.mixing.targets import Weights, with_targets
from govlake.storage.scratch import materialize

_BUCKET_BITS = 12


@dataclass(frozen=True)
class Recipe:
    """Mix configuration. Sizes use the unit of the ``size`` column, usually words or tokens.

    ``share`` is the size of the mix as a fraction of the input size. No row is sampled more than
    ``max_epochs`` times. The sources table is broadcast, so inputs with more than ``max_sources``
    sources are rejected.
    """

    weights: Weights
    share: float = 1.0
    max_epochs: int = 3
    block_size: int = 1 << 14
    shard_size: int = 1 << 21
    seed: int = 0
    max_sources: int = 100_000


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def plan_mix(
    rows: DataFrame, recipe: Recipe, *, source: Column, size: Column, identity: Column
) -> DataFrame:
    """Add ``source_size``, the source's ``target`` and the row's ``draws`` (epoch and shard).

    Rows are never split, so a source misses its target by at most half a row. Sample counts within
    a source differ by at most one; ``identity`` and the seed determine which rows get the extra one.

    Null is treated as a separate source. A null size counts as 0, and a source with zero weight or
    size is not sampled. Duplicate rows are counted and sampled separately. Every input row is
    returned once, empty input yields empty output, and result columns overwrite input columns of
    the same name.
    """
    planned = _build_plan(rows, recipe, source, size, identity)
    return unpack_rows(planned, "source_size", "target", "draws")


def mix(
    rows: DataFrame, recipe: Recipe, *, source: Column, size: Column, identity: Column
) -> DataFrame:
    """Return the sampled mix: one row per ``plan_mix`` draw, with only the input columns.

    Each shard's rows are contiguous within one partition, in pseudorandom order.
    """
    planned = _build_plan(rows, recipe, source, size, identity)
    # Shards are equally sized, so assign them round-robin. Hash partitioning would cause skew.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled = planned.select("row", "lot", "before", F.inline("draws")).repartitionById(
        num_partitions, "shard"
    )
    return unpack_rows(
        sampled.sortWithinPartitions("shard", F.xxhash64("lot", "before", "epoch"))
    )


def _build_plan(
    rows: DataFrame, recipe: Recipe, source: Column, size: Column, identity: Column
) -> DataFrame:
    packed = pack_rows(
        rows,
        name=source,
        size=F.coalesce(size.cast("long"), F.lit(0)),
        lot=F.xxhash64(F.lit(recipe.seed), identity),
    )
    sizes = materialize(packed.drop("row"))
    sources = sizes.groupBy(F.col("name").alias("source")).agg(
        F.sum("size").alias("source_size")
    )
    if sources.count() > recipe.max_sources:
        raise ValueError(
            f"There are more sources than max_sources={recipe.max_sources}."
        )
    sources = materialize(
        with_targets(sources, recipe.weights, recipe.share, recipe.max_epochs)
    )
    num_shards = max(
        1, math.ceil((sources.agg(F.sum("target")).first()[0] or 0) / recipe.shard_size)
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        num_blocks = F.floor(F.col("source_size") / recipe.block_size) + 1
        joined = df.join(
            F.broadcast(sources), F.col("name").eqNullSafe(F.col("source"))
        )
        return joined.withColumn("block", F.pmod("lot", num_blocks))

    plans = _assign_shards(
        materialize(_sample_blocks(assign_blocks(sizes))), num_shards, recipe.seed
    )
    planned = assign_blocks(packed).join(plans, ["number", "block"], "left")
    planned = planned.withColumn(
        "before", _exclusive_prefix_sum("size", ["number", "block"], "lot", "size")
    )
    midpoint = F.col("before") + F.col("size") / 2
    selected = F.filter("plan", lambda draw: midpoint < draw.wanted)
    draws = F.transform(selected, lambda draw: draw.dropFields("wanted"))
    return planned.withColumn("draws", F.coalesce(draws, F.array()))


def _sample_blocks(sizes: DataFrame) -> DataFrame:
    """Return one row per sampled block and epoch, with the remaining target size as ``wanted``."""
    blocks = sizes.groupBy("number", "source_size", "target", "block").agg(
        F.sum("size").alias("n")
    )
    blocks = _with_block_offsets(blocks, "n", F.xxhash64("number", "block"))
    last_epoch = F.floor(F.try_divide("target", "source_size")).cast("int")
    epochs = blocks.withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
    remaining = (
        F.col("target") - F.col("epoch") * F.col("source_size") - F.col("offset")
    )
    return epochs.select("number", "block", "epoch", remaining.alias("wanted")).where(
        "wanted > 0"
    )


def _assign_shards(sampled: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Build each block's ``plan``, which assigns it to a shard in each of its epochs."""
    sort_key = F.xxhash64(F.lit(seed), "number", "block", "epoch")
    permuted = _with_block_offsets(sampled.withColumn("one", F.lit(1)), "one", sort_key)
    offsets = F.sequence("first", F.col("first") + F.col("count") - 1)
    assignments = split_quotas(sampled.groupBy("number").count(), num_shards, seed)
    assignments = assignments.select(
        "number", "shard", F.explode(offsets).alias("offset")
    )
    plan = F.sort_array(F.collect_list(F.struct("epoch", "shard", "wanted"))).alias(
        "plan"
    )
    return (
        permuted.join(assignments, ["number", "offset"])
        .groupBy("number", "block")
        .agg(plan)
    )


def _with_block_offsets(
    blocks: DataFrame, length_col: str, sort_key: Column
) -> DataFrame:
    """Add each block's ``offset`` within its source, ordered by the hash ``sort_key``.

    Prefix sums run within hash buckets and then across bucket totals, which avoids a window over
    all blocks of a source.
    """
    keys = ["number", "stretch"]
    blocks = blocks.withColumns(
        {"turn": sort_key, "stretch": F.shiftright(sort_key, 64 - _BUCKET_BITS)}
    )
    buckets = blocks.groupBy(*keys).agg(F.sum(length_col).alias("length"))
    starts = buckets.select(
        *keys, _exclusive_prefix_sum("length", ["number"], "stretch").alias("start")
    )
    offset = F.col("start") + _exclusive_prefix_sum(length_col, keys, "turn")
    return blocks.join(starts, keys).withColumn("offset", offset)


def _exclusive_prefix_sum(
    value_col: str, partition_by: list[str], *order_by: str
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - F.col(value_col)
