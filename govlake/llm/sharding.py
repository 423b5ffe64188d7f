"""Partition rows into shards of nearly equal size using histogram sort (Kalé and Krishnan, 1993).

Rows are ordered by a hashed key. Each pass scans a narrow table of keys and sizes, computes the
exact bytes below a set of probe keys, and refines the probes wherever a boundary is still out of
tolerance. The full rows are shuffled only once, after all splitters are final.
"""

import json
import math
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from govlake.llm.common.rows import pack_rows, unpack_rows
from govlake.operators.frames import literal_frame
from govlake.storage.scratch import materialize

# Bit fields of the sort key, most significant first. Probes are refined in whole steps, so a
# boundary falls between groups if possible, then between rows, and between duplicates last.
GROUP_BITS, ROW_BITS, REPEAT_BITS = 30, 18, 12
STEP_BITS = 6


@dataclass(frozen=True)
class Splitter:
    """A boundary key, with the exact total size and count of the rows below it."""

    key: int
    size: int
    rows: int


def shard_by_size(
    rows: DataFrame,
    shards: int,
    *,
    size: Column,
    group: Column,
    identity: Column,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot`` (consecutive from 0), and return the rows in order.

    Each boundary deviates from its ideal position by at most ``tolerance`` times the shard size or
    half the largest row, whichever is greater. Rows in the same ``group`` share a shard unless that
    would violate the tolerance, in which case they are split by ``identity``. Shards are subdivided
    to match the number of shuffle partitions, so a low shard count does not limit sort parallelism.

    A null size counts as 0, and null is a valid group or identity. Duplicate rows each get a slot
    and may be split across shards. With fewer rows than shards, some shards stay empty. Empty input
    yields empty output, and result columns overwrite input columns of the same name.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    key = _hash_bit_field(group, GROUP_BITS, ROW_BITS + REPEAT_BITS) + _hash_bit_field(
        identity, ROW_BITS, REPEAT_BITS
    )
    row_size = F.coalesce(size.cast("long"), F.lit(0))
    keyed = pack_rows(rows, key=key, size=row_size, tie=F.xxhash64(group, identity))
    parts_per_shard = math.ceil(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) / shards
    )

    splitters, converged = find_splitters(
        materialize(keyed.select("key", "size")), shards, parts_per_shard, tolerance
    )
    if not converged:
        # Duplicates differ only by position. Salt the key with it and materialize for stable retries.
        salt = _hash_bit_field(F.monotonically_increasing_id(), REPEAT_BITS, 0)
        keyed = materialize(keyed.withColumn("key", F.col("key") + salt))
        splitters, _ = find_splitters(
            keyed.select("key", "size"), shards, parts_per_shard, tolerance
        )

    slot_offsets = [
        s.rows - splitters[i - i % parts_per_shard].rows
        for i, s in enumerate(splitters)
    ]
    assigned = keyed.withColumn(
        "part", _floor_index([s.key for s in splitters], F.col("key"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("part").orderBy("key", "tie", "size")
    )
    return unpack_rows(
        assigned.repartitionById(len(splitters), "part").withColumn(
            "place", row_number
        ),
        shard=F.floor(F.col("part") / parts_per_shard).cast("int"),
        slot=_array_literal(slot_offsets)[F.col("part")] + F.col("place") - 1,
    )


def find_splitters(
    sizes: DataFrame, shards: int, parts_per_shard: int, tolerance: float
) -> tuple[list[Splitter], bool]:
    """Return each partition's starting splitter and whether all shards meet the tolerance."""
    total_size, max_size = (
        value or 0 for value in sizes.agg(F.sum("size"), F.max("size")).first()
    )
    slack = max(tolerance * total_size / shards, max_size / 2)
    targets = [
        total_size * i / (shards * parts_per_shard)
        for i in range(shards * parts_per_shard)
    ]
    best = [Splitter(0, 0, 0)] * len(targets)
    # Maps the index of each unresolved target to the start of the key range containing it.
    pending = {i: best[0] for i, target in enumerate(targets) if target > slack}
    bits = GROUP_BITS + ROW_BITS + REPEAT_BITS
    while pending and bits:
        bits -= STEP_BITS
        histograms = _probe_key_ranges(sizes, set(pending.values()), bits)
        for i, start in list(pending.items()):
            target, probes = targets[i], histograms[start]
            upper = bisect_left(probes, target, key=lambda probe: probe.size)
            pending[i] = probes[upper - 1]
            best[i] = min(
                probes[upper - 1 : upper + 1], key=lambda p: abs(p.size - target)
            )
            max_error = (
                max(slack / parts_per_shard, max_size / 2)
                if i % parts_per_shard
                else slack
            )
            if abs(best[i].size - target) <= max_error:
                del pending[i]
    return _clamp_splitters(best, parts_per_shard), all(
        i % parts_per_shard for i in pending
    )


def _probe_key_ranges(
    sizes: DataFrame, starts: set[Splitter], bits: int
) -> dict[Splitter, list[Splitter]]:
    """Build a cumulative histogram for each unresolved key range.

    Each histogram lists the range's start, followed by both bounds of every non-empty bucket.
    """
    start_by_range = {start.key >> bits + STEP_BITS: start for start in starts}
    ranges = literal_frame(
        sizes.sparkSession, ({"range": r} for r in start_by_range), "range long"
    )
    buckets = sizes.select(F.shiftright("key", bits).alias("step"), "size")
    buckets = buckets.join(
        F.broadcast(ranges), F.shiftright("step", STEP_BITS) == F.col("range")
    )
    histograms = defaultdict(list, {start: [start] for start in starts})
    for bucket, size, rows in sorted(
        buckets.groupBy("step").agg(F.sum("size"), F.count("*")).collect()
    ):
        probes = histograms[start_by_range[bucket >> STEP_BITS]]
        previous = probes[-1]
        probes.append(Splitter(bucket << bits, previous.size, previous.rows))
        probes.append(
            Splitter(bucket + 1 << bits, previous.size + size, previous.rows + rows)
        )
    return histograms


def _clamp_splitters(splitters: list[Splitter], parts_per_shard: int) -> list[Splitter]:
    """Clamp each partition's splitter to its shard's key range, preserving shard boundaries."""

    def sort_by_key(items: list[Splitter]) -> list[Splitter]:
        return sorted(items, key=lambda splitter: splitter.key)

    bounds = [*sort_by_key(splitters[::parts_per_shard]), sort_by_key(splitters)[-1]]
    return sort_by_key(
        [
            (
                sort_by_key(
                    [
                        bounds[i // parts_per_shard],
                        splitter,
                        bounds[i // parts_per_shard + 1],
                    ]
                )[1]
                if i % parts_per_shard
                else bounds[i // parts_per_shard]
            )
            for i, splitter in enumerate(splitters)
        ]
    )


def _hash_bit_field(value: Column, bits: int, shift: int) -> Column:
    return F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(F.lit(shift), value), 64 - bits), shift
    )


def _array_literal(values: list[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<long>")


def _floor_index(sorted_values: list[int], key: Column) -> Column:
    """Return the index of the last value less than or equal to ``key``, using binary search."""
    strides = F.array(
        *(F.lit(1 << n) for n in reversed(range(len(sorted_values).bit_length())))
    )
    values = _array_literal(sorted_values)
    return F.aggregate(
        strides,
        F.lit(0),
        lambda acc, n: F.when(F.get(values, acc + n) <= key, acc + n).otherwise(acc),
    )
