"""Joins that handle skewed keys.

No broadcast hints are used: all inputs grow with the tenant, so Spark decides from runtime sizes.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlake.functions.times import time_bucket
from govlake.operators.salting import Salting


def join_dimension(
    df: DataFrame,
    dim_df: DataFrame,
    key: str,
    columns: Sequence[str] | Mapping[str, str],
    *,
    dimension_key: str | None = None,
    as_of: str | None = None,
    salting: Salting | None = None,
    how: str = "left",
    on_the_way: Callable[[DataFrame, list[str]], DataFrame] | None = None,
) -> DataFrame:
    """Join dimension ``columns`` onto ``df`` by key. By default, unmatched rows get nulls.

    ``columns`` may map output names to dimension column names. With ``as_of``, the dimension is an
    SCD Type 2 history and each row joins to the version valid on the date in that column.

    Adaptive query execution (AQE) only splits a skewed key once its input is very large. Pass
    ``salting`` when that is too late: for the largest logs, or when a key matches many dimension
    rows and the output fans out.

    ``on_the_way`` is a pre-join transform that shares the join's shuffle. It receives the DataFrame
    and the columns to partition by, and returns the DataFrame to join.
    """
    column_map = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    select_exprs = [f"{dimension_key or key} AS _key"]
    select_exprs += [f"{source} AS {name}" for name, source in column_map.items()]
    # AQE splits a skewed join only if both inputs come directly from a shuffle.
    # A computed key prevents Spark from reusing the dimension's existing partitioning.
    computed_key = "greatest(_key, _key)"
    condition = f"{key} = {computed_key}"
    if as_of is not None:
        select_exprs += ["valid_from AS _from", "valid_to AS _to"]
        condition += f" AND _from <= {as_of} AND (_to IS NULL OR _to > {as_of})"
    dim_df = dim_df.selectExpr(*select_exprs)
    partition_cols = [key]
    if salting is not None and salting.salts is not None:
        df = salting.scatter(df, F.col(key), "_salt")
        dim_df = salting.replicate(dim_df, F.expr(computed_key), "_key_salt")
        condition += " AND _salt = _key_salt"
        partition_cols.append("_salt")
    if on_the_way is not None:
        df = on_the_way(df, partition_cols)
    joined = df.join(dim_df, F.expr(condition), how)
    return joined.drop("_key", "_from", "_to", "_salt", "_key_salt")


def range_join(
    periods: DataFrame,
    events: DataFrame,
    key: str,
    *,
    start: Column,
    end: Column,
    time: str,
    slot_seconds: int,
) -> DataFrame:
    """Join each period to the events with the same key whose ``time`` is in ``[start, end]``.

    Periods are exploded into the time buckets they overlap and joined on key and bucket, so each
    event is only compared with nearby periods. Buckets with high fan-out are salted on both sides.
    """
    period_buckets = F.sequence(
        time_bucket(start, slot_seconds), time_bucket(end, slot_seconds)
    )
    period_cols = periods.columns
    event_cols = [name for name in events.columns if name != key]

    def add_bucket_key(df: DataFrame, bucket: Column) -> DataFrame:
        bucketed = df.withColumn("_slot", bucket).dropna(subset=[key, "_slot"])
        return bucketed.withColumn("_cell", F.struct(key, "_slot"))

    periods = add_bucket_key(periods, F.explode(period_buckets))
    events = add_bucket_key(events, time_bucket(time, slot_seconds))
    salting = Salting.measure(periods, "_cell", period_cols, partners=events)
    joined = join_dimension(
        periods, events, "_cell", event_cols, salting=salting, how="inner"
    )
    return joined.where(F.col(time).between(start, end)).select(
        *period_cols, *event_cols
    )
