"""Deduplicate records that were delivered more than once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from govlake.operators.ordered import MAX_WINDOW_ROWS

# Number of hash buckets for hot key detection. Bounds each task's shuffle output for that check.
_KEY_BUCKETS = 1 << 16


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark plans this as a partial top-1 before the shuffle, so each input partition shuffles only
    one row per key, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def earliest_rows_per_key(
    df: DataFrame,
    key: str,
    time: str,
    known_keys: DataFrame | None = None,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Return all rows at the earliest ``time`` for each key, excluding ``known_keys``.

    A rank window needs a single shuffle and drops most later rows before it, but it keeps all ties
    and so cannot reduce skew. If a hot key is possible, the minimum times are aggregated instead and
    joined back on both key and time. Both strategies drop rows with a null key or time.
    """
    bucket_counts = df.groupBy(F.pmod(F.xxhash64(key), _KEY_BUCKETS)).count()
    if bucket_counts.where(F.col("count") > max_window_rows).isEmpty():
        rank = F.rank().over(Window.partitionBy(key).orderBy(time))
        ranked = df.where(F.isnotnull(key) & F.isnotnull(time)).withColumn(
            "_place", rank
        )
        earliest = ranked.where("_place = 1").drop("_place")
        return (
            earliest
            if known_keys is None
            else exclude_known_keys(earliest, known_keys.select(key).distinct(), [key])
        )
    min_times = df.groupBy(key).agg(F.min(time).alias(time))
    if known_keys is not None:
        min_times = exclude_known_keys(
            min_times, known_keys.select(key).distinct(), [key]
        )
    return df.join(min_times, [key, time], "left_semi").select(*df.columns)


def exclude_known_keys(
    df: DataFrame, known_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``known_keys``."""
    return df.join(known_keys.select(*keys), list(keys), "left_anti").select(
        *df.columns
    )
