"""Count distinct events in a trailing window without a range join.

Each event emits a +1 delta just after it occurs and a -1 delta when it leaves the window. The count
at any timestamp is the cumulative sum of the deltas, so the cost does not grow with the number of
overlapping windows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.functions.times import time_bucket
from govlake.operators.frames import union_by_name

_MICROS_PER_SECOND = 1_000_000
_SLICE_SECONDS = 300


def trailing_counts(
    probes: DataFrame, events: DataFrame, key: str, window_seconds: int
) -> DataFrame:
    """Add ``prior_events`` and ``last_event_time`` to each probe row.

    Both columns cover the distinct ``event_id`` values for the probe's key in the interval
    ``[time - window_seconds, time)``. Both inputs must have a ``time`` column.
    """
    bucket = time_bucket("time", window_seconds)
    valid_probes = probes.dropna(subset=[key, "time"])
    probe_buckets = valid_probes.select(
        key, F.explode(F.array(bucket - 1, bucket)).alias("slot")
    )
    valid_events = events.dropna(subset=[key, "time", "event_id"]).withColumn(
        "slot", bucket
    )
    deltas = union_by_name(
        _build_count_deltas(
            valid_events.join(probe_buckets, [key, "slot"], "left_semi"),
            key,
            window_seconds,
        ),
        valid_probes.selectExpr(
            key, "unix_micros(time) AS moment", "0 AS step", "true AS asked"
        ),
    )
    counts = _cumulative_counts(deltas, key).selectExpr(
        key,
        "timestamp_micros(moment) AS time",
        "level AS prior_events",
        "IF(level > 0, timestamp_micros(seen), NULL) AS last_event_time",
    )
    probes_with_counts = probes.join(counts, [key, "time"], "left").fillna(
        {"prior_events": 0}
    )
    return probes_with_counts.select(*probes.columns, "prior_events", "last_event_time")


def _build_count_deltas(events: DataFrame, key: str, window_seconds: int) -> DataFrame:
    """Emit +1/-1 deltas per event. A later duplicate ends the prior interval, so it counts once."""
    occurrences = events.selectExpr(
        key, "event_id", "unix_micros(time) AS seen"
    ).distinct()
    next_occurrence = f"lead(seen) OVER (PARTITION BY {key}, event_id ORDER BY seen)"
    interval_end = (
        f"least(seen + {window_seconds * _MICROS_PER_SECOND}, {next_occurrence})"
    )
    return occurrences.selectExpr("*", f"{interval_end} AS last_counted").selectExpr(
        key,
        "stack(2, seen + 1, 1, seen, last_counted + 1, -1, NULL) AS (moment, step, seen)",
    )


def _cumulative_counts(deltas: DataFrame, key: str) -> DataFrame:
    """Return the running count (``level``) and latest event time (``seen``) at each probe time.

    Deltas are first summed within short time slices. Only the probe rows and the last row of each
    slice then go through the window over the entire key.
    """
    net_deltas = deltas.groupBy(key, "moment").agg(
        F.expr(f"moment DIV {_SLICE_SECONDS * _MICROS_PER_SECOND} AS slice"),
        F.expr("sum(step) AS step"),
        F.expr("max(seen) AS seen"),
        F.expr("bool_or(asked) AS asked"),
    )
    slice_window = f"OVER (PARTITION BY {key}, slice ORDER BY moment)"
    slice_totals = net_deltas.selectExpr(
        key,
        "moment",
        "asked",
        f"sum(step) {slice_window} AS rise",
        f"max(seen) {slice_window} AS seen",
        f"lead(moment) {slice_window} IS NULL AS ends_slice",
    ).where("asked OR ends_slice")
    key_window = f"OVER (PARTITION BY {key} ORDER BY moment)"
    return slice_totals.selectExpr(
        key,
        "moment",
        "asked",
        f"sum(IF(ends_slice, rise, 0)) {key_window} + IF(ends_slice, 0, rise) AS level",
        f"max(seen) {key_window} AS seen",
    ).where("asked")
