"""Collapse full snapshots into validity intervals without sorting them.

Most rows are unchanged between snapshots. A hash aggregation deduplicates them and records the
snapshots containing each row in a bitmask. Window functions then process one row per change instead
of one per snapshot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A long has 64 bits; one is reserved for the sign and one for a carry.
SNAPSHOTS_PER_MASK = 62
_SALTS = 1024


def collapse_snapshots(
    df: DataFrame, timestamps: Sequence[int], dedupe_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row for each run of consecutive snapshots that contain the same row.

    ``timestamps`` lists the ``ingestion_ts`` of all snapshots in order, as epoch microseconds. A run
    starts at ``ingestion_ts`` and ends at ``until``, the next snapshot's timestamp or null. Long runs
    are split into adjacent intervals. With ``dedupe_keys``, each snapshot keeps only the first row
    per key, ordered by the remaining columns.
    """
    value_cols = [name for name in df.columns if name != "ingestion_ts"]
    ts_array = f"array({', '.join(f'{ts}L' for ts in timestamps)})"
    indexed = df.selectExpr(
        *value_cols,
        f"int(array_position({ts_array}, unix_micros(ingestion_ts))) - 1 AS _number",
    )
    masks = indexed.groupBy(
        *value_cols, F.expr(f"_number - _number % {SNAPSHOTS_PER_MASK} AS _offset")
    ).agg(F.expr(f"bit_or(shiftleft(1L, _number % {SNAPSHOTS_PER_MASK})) AS _mask"))

    if dedupe_keys:
        order = [name for name in value_cols if name not in dedupe_keys]
        # Deduplicate per salt first, so no single task receives all distinct rows of a hot key.
        masks = _deduplicate_snapshot_masks(
            masks, [*dedupe_keys, F.pmod(F.xxhash64(*order), _SALTS)], order
        )
        masks = _deduplicate_snapshot_masks(
            masks.repartition(*dedupe_keys), dedupe_keys, order
        )

    bits = masks.selectExpr(
        "*",
        f"explode(sequence(0, {min(len(timestamps), SNAPSHOTS_PER_MASK) - 1})) AS _bit",
    )
    run_starts = bits.where("getbit(_mask & ~shiftleft(_mask, 1), _bit) = 1")
    # Adding a run's lowest bit propagates a carry that clears exactly the bits of that run.
    run_length = "bit_count(_mask & ~(_mask + shiftleft(1L, _bit)))"
    return run_starts.selectExpr(
        *value_cols,
        f"timestamp_micros(get({ts_array}, _offset + _bit)) AS ingestion_ts",
        f"timestamp_micros(get({ts_array}, _offset + _bit + {run_length})) AS until",
    )


def _deduplicate_snapshot_masks(
    masks: DataFrame, partition_cols: Sequence[Column | str], order: Sequence[str]
) -> DataFrame:
    """Keep each snapshot's bit only on the first row that has it in each window partition."""
    window = (
        Window.partitionBy(*partition_cols, "_offset")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deduplicated_mask = F.expr("_mask & ~coalesce(_claimed, 0L)")
    with_seen_bits = masks.withColumn("_claimed", F.bit_or("_mask").over(window))
    return (
        with_seen_bits.withColumn("_mask", deduplicated_mask)
        .where("_mask != 0")
        .drop("_claimed")
    )
