"""Feed rows and their fetch timestamps.

All rows of a fetch share one ``ingestion_ts``, so its cardinality grows over time rather than with
tenant size. A short list of timestamps is inlined into the query plan as a literal, which avoids
shuffling the feed on a few hot keys. A longer list falls back to a join.
"""

import math
from collections.abc import Collection, Sequence
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlake.functions.times import SECONDS_PER_DAY, utc_date
from govlake.operators.dedupe import first_per_key
from govlake.operators.frames import union_by_name
from govlake.operators.ordered import with_previous_value
from govlake.operators.snapshots import collapse_snapshots

MAX_LISTED_FETCHES = 4096
# Sorting this many feed rows uses about 200 MB of memory.
ROWS_PER_SORT = 500_000


def fetch_day(time: int) -> int:
    """Convert a fetch timestamp in epoch microseconds to a UTC epoch day."""
    return time // (SECONDS_PER_DAY * 1_000_000)


def fetched_at(times: Collection[int]) -> Column:
    """Return a predicate matching the given fetches. Its range bounds enable file skipping."""
    if not times:
        return F.lit(False)
    return F.expr(
        f"""ingestion_ts >= timestamp_micros({min(times)})
            AND ingestion_ts <= timestamp_micros({max(times)})
            AND unix_micros(ingestion_ts) IN ({", ".join(f"{time}L" for time in times)})"""
    )


class Fetches:
    """One or more complete fetches of a feed.

    Pass ``times`` and ``largest_partition`` (an upper bound on rows per partition) if known.
    """

    def __init__(
        self,
        rows: DataFrame,
        times: Sequence[int] | None = None,
        max_listed: int = MAX_LISTED_FETCHES,
        largest_partition: float = math.inf,
    ):
        self.rows = rows
        self._known_times = times
        self._max_listed = max_listed
        self._largest_partition = largest_partition

    @cached_property
    def _times(self) -> list[int] | None:
        """The sorted fetch timestamps, or None if there are more than ``max_listed``."""
        times = self._known_times
        if times is None:
            times_df = self._distinct().select(F.unix_micros("ingestion_ts"))
            times = [time for (time,) in times_df.take(self._max_listed + 1)]
        return sorted(times) if len(times) <= self._max_listed else None

    def first_time(self) -> Column:
        """Return the earliest fetch timestamp, or null if there are no fetches."""
        if self._times is None:
            return self.rows.agg(F.min("ingestion_ts")).scalar()
        return F.timestamp_micros(F.lit(min(self._times, default=None)).cast("bigint"))

    def spans(self, df: DataFrame, one_per: Sequence[str] = ()) -> DataFrame:
        """Compute validity intervals, treating each fetch as a full snapshot.

        A row is valid from ``ingestion_ts`` to ``until``, which is a later fetch timestamp, or null
        after the last fetch. If ``one_per`` is given, each fetch is deduplicated on that key,
        keeping the row that sorts first.
        """
        if self._times is not None and len(self._times) > 1:
            return collapse_snapshots(df, self._times, one_per)
        if one_per:
            key_cols = [*one_per, "ingestion_ts"]
            df = first_per_key(
                df, key_cols, [c for c in df.columns if c not in key_cols]
            )
        if self._times is not None:
            return df.withColumn("until", F.lit(None).cast("timestamp"))
        intervals_df = with_previous_value(
            self._distinct().withColumn("_schedule", F.lit(0)),
            "until",
            F.col("ingestion_ts"),
            keys=["_schedule"],
            order=[F.desc("ingestion_ts")],
        )
        return df.join(intervals_df, "ingestion_ts").select(*df.columns, "until")

    def first_of_each_day(self) -> DataFrame:
        """Return the rows of the earliest fetch of each UTC day."""
        if self._times is None:
            earliest_df = self.rows.groupBy(utc_date("ingestion_ts")).agg(
                F.min("ingestion_ts").alias("_earliest")
            )
            return self.rows.join(
                earliest_df, F.expr("ingestion_ts = _earliest"), "left_semi"
            )
        later_times = [
            time
            for prev, time in pairwise(self._times)
            if fetch_day(prev) == fetch_day(time)
        ]
        return self.rows.where(~fetched_at(later_times))

    def sorted_by_day(
        self, then_by: Sequence[str] = (), rows_per_sort: int = ROWS_PER_SORT
    ) -> "Fetches":
        """Return the same fetches, sorted by UTC day within each partition.

        A backfill partition may hold more rows than a task can sort in memory. In that case the
        feed is read in several passes, each covering a subset of days, to avoid spilling to disk.
        """
        day, num_passes = utc_date("ingestion_ts"), 1
        if self._largest_partition > rows_per_sort:
            pass_count = F.least(
                F.ceil(F.count("*") / rows_per_sort), F.count_distinct(day)
            )
            passes_df = self.rows.groupBy(F.spark_partition_id()).agg(
                pass_count.alias("passes")
            )
            num_passes = passes_df.agg(F.max("passes")).first()[0] or 1
        dfs = (
            self.rows.where(F.pmod(F.unix_date(day), num_passes) == n)
            for n in range(num_passes)
        )
        sorted_df = union_by_name(*dfs).sortWithinPartitions(day, *then_by)
        return Fetches(sorted_df, self._known_times, self._max_listed)

    def _distinct(self) -> DataFrame:
        return self.rows.select("ingestion_ts").distinct()
