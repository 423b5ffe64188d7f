"""Order-dependent operators that avoid sorting all rows of a hot key in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from govlake.storage.scratch import materialize

MAX_WINDOW_ROWS = 250_000


def with_previous_value(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[Column | str],
    max_window_rows: int = MAX_WINDOW_ROWS,
    has_hot_key: bool | None = None,
) -> DataFrame:
    """Add the last non-null ``value`` from the preceding rows with the same key.

    Uses a single window if there are no hot keys; otherwise the rows are range-partitioned and
    processed in parallel. Both strategies give the same result. Unless ``has_hot_key`` is given,
    rows are counted per key to choose the strategy.
    """
    if has_hot_key is None:
        has_hot_key = (
            not df.groupBy(*keys).count().where(f"count > {max_window_rows}").isEmpty()
        )
    with_value = df.withColumn("_value", value)
    if has_hot_key:
        result = _with_previous_value_sliced(with_value, output_col, keys, order)
    else:
        result = with_value.withColumn(
            output_col, _previous_non_null_value(keys, order)
        )
    return result.select(*df.columns, output_col)


def _previous_non_null_value(
    keys: Sequence[str], order: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last("_value", ignorenulls=True).over(window)


def _with_previous_value_sliced(
    df: DataFrame, output_col: str, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The source partition ID is the last sort key, so even duplicates spread across partitions.
    # Materialize so recomputation cannot change the sampled range boundaries or row positions.
    partitioned = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(num_partitions, *keys, *order, "_origin")
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    ).withColumn("_key", F.struct(*keys))
    # Only a partition's last key can continue into the next, so each needs one carry-over row.
    candidate = F.when(F.isnotnull("_value"), F.struct("_position", "_key", "_value"))
    last_values = partitioned.groupBy("_slice").agg(F.max(candidate).alias("_value"))
    carry_overs = last_values.select(
        "_slice", _previous_non_null_value([], ["_slice"]).alias("_handed")
    )
    local_value = _previous_non_null_value(["_slice", *keys], ["_position"])
    carried_value = F.expr("CASE WHEN _handed._key <=> _key THEN _handed._value END")
    return (
        partitioned.repartitionById(num_partitions, "_slice")
        .join(F.broadcast(carry_overs), "_slice")
        .withColumn(output_col, F.coalesce(local_value, carried_value))
    )


def top_n(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a leading 1-based ``place`` column."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias("place"), "*")
