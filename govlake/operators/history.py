"""Build SCD Type 2 history from any number of full snapshots in one pass.

Each snapshot row is an *interval*, valid from its ``ingestion_ts`` to ``until``, the timestamp of
the next snapshot (null for the latest). A version is a run of adjacent intervals with the same
tracked values. A key missing from a snapshot leaves a gap between its intervals, so deletions and
reappearances are detected without an extra join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from govlake.functions.times import utc_date
from govlake.operators.dedupe import first_per_key


def merge_adjacent_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    repeats_previous: Column | None = None,
) -> DataFrame:
    """Merge adjacent intervals with equal ``tracked_cols``, taking other columns from the first.

    Where ``repeats_previous`` is true, an interval extends the previous one regardless of its values.
    The input must have at most one interval per key and snapshot, which bounds each window partition.
    """
    window = Window.partitionBy(*keys).orderBy("ingestion_ts")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    values = F.struct(*tracked_cols)
    is_unchanged = F.lag(values).over(window).eqNullSafe(values)
    if repeats_previous is not None:
        is_unchanged |= repeats_previous
    run_starts = intervals.withColumns(
        {
            "_unchanged": is_unchanged,
            "_previous_until": F.lag("until").over(window),
            "_final_until": F.last("until").over(unbounded_window),
        }
    ).where("NOT (_unchanged AND _previous_until <=> ingestion_ts)")
    until = F.coalesce(F.lead("_previous_until").over(window), "_final_until")
    return run_starts.withColumn("until", until).drop(
        "_unchanged", "_previous_until", "_final_until"
    )


@dataclass(frozen=True)
class Versioning:
    """An entity's business keys and the tracked columns whose changes create a new version.

    Comparisons are null-safe for both keys and tracked columns.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]

    def versions(self, intervals: DataFrame) -> DataFrame:
        """Return one row per version, valid over ``[valid_from, valid_to)``."""
        start_date = utc_date("ingestion_ts")
        validity_cols = {
            "ingestion_date": start_date,
            "valid_from": start_date,
            "valid_to": utc_date("until"),
            "is_current": F.isnull("until"),
        }
        return (
            merge_adjacent_intervals(intervals, self.keys, self.tracked)
            .withColumns(validity_cols)
            .drop("until")
        )

    def one_per_day(self, history: DataFrame) -> DataFrame:
        """Keep the latest version for each key and ``valid_from`` date."""
        return first_per_key(
            history, [*self.keys, "valid_from"], [F.desc("ingestion_ts")]
        )


def current(history: DataFrame) -> DataFrame:
    """Return the current versions."""
    return history.where("is_current")


def state_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the versions valid at the end of ``as_of_date``."""
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > as_of_date)
    return history.where((F.col("valid_from") <= as_of_date) & not_expired)


def covered_periods(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's validity ranges into non-overlapping periods.

    Starts and ends are netted per day first, so each window partition has at most one row per day.
    """
    deltas = versions.selectExpr(
        *keys, "stack(2, valid_from, 1, valid_to, -1) AS (day, step)"
    )
    daily_deltas = (
        deltas.where("day IS NOT NULL")
        .groupBy(*keys, "day")
        .agg(F.sum("step").alias("step"))
    )
    window = Window.partitionBy(*keys).orderBy("day")
    boundaries = daily_deltas.withColumn("in_force", F.sum("step").over(window)).where(
        "(in_force > 0) != (in_force - step > 0)"
    )
    periods = boundaries.withColumn("valid_to", F.lead("day").over(window)).where(
        "in_force > 0"
    )
    return periods.selectExpr(*keys, "day AS valid_from", "valid_to")


def with_gaps(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill the gaps around non-overlapping periods with rows where ``is_covered`` is false.

    Every date falls in exactly one row per key. The leading gap has a null ``valid_from``.
    """
    window = Window.partitionBy(*keys).orderBy("valid_from")
    ordered = periods.withColumns(
        {
            "place": F.row_number().over(window),
            "next_start": F.lead("valid_from").over(window),
        }
    )
    segments = ordered.selectExpr(
        *keys,
        """stack(3,
            place = 1, NULL, valid_from, false,
            true, valid_from, valid_to, true,
            valid_to IS NOT NULL, valid_to, next_start, false
        ) AS (occurs, valid_from, valid_to, is_covered)""",
    )
    return segments.where("occurs").drop("occurs")


def change_log(
    history: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Convert one-per-day versions to ``created``, ``changed``, ``returned`` and ``retired`` events.

    Each event has a ``change_date`` and, for each of ``columns``, an ``old_`` and a ``new_`` value.
    """
    window = Window.partitionBy(*keys).orderBy("valid_from")
    values = F.struct(*columns)
    versions = history.select(
        *keys,
        "valid_from",
        "valid_to",
        values.alias("own"),
        F.lag(values).over(window).alias("previous"),
        F.lag("valid_to").over(window).alias("previous_end"),
        F.lead("valid_from").over(window).alias("next_start"),
    )
    events = versions.selectExpr(
        *keys,
        """stack(2,
            valid_from,
            CASE WHEN previous IS NULL THEN 'created'
                 WHEN previous_end = valid_from THEN 'changed'
                 ELSE 'returned' END,
            previous, own,
            nullif(valid_to, next_start), 'retired', own, NULL
        ) AS (change_date, change_type, old, new)""",
    )
    return events.where("change_date IS NOT NULL").selectExpr(
        *keys,
        "change_date",
        "change_type",
        *(
            f"{prefix}.{name} AS {prefix}_{name}"
            for name in columns
            for prefix in ("old", "new")
        ),
    )
