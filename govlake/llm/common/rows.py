"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlake.storage.scratch import materialize


def pack_rows(df: DataFrame, /, **derived_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and add the derived columns alongside it."""
    aliased_cols = (column.alias(name) for name, column in derived_cols.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_rows(df: DataFrame, /, *names: str, **derived_cols: Column) -> DataFrame:
    """Unpack ``row`` and append the result columns, replacing input columns of the same name."""
    results = {name: F.col(name) for name in names} | derived_cols
    input_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    projected = df.select(
        "row", *(column.alias(name) for name, column in results.items())
    )
    return projected.select(
        *(projected["row"][name].alias(name) for name in input_cols), *results
    )


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def digest(content: Column | str) -> Column:
    """Return the content's SHA-256 hash, truncated to 16 bytes."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def settle(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage and trigger JVM GC to free its shuffle files.

    Spark frees shuffle files when their plan is garbage collected, which by default it forces only
    every 30 minutes. Files from full-corpus shuffles would accumulate on disk in the meantime.
    """
    materialized = materialize(df)
    df.sparkSession._jvm.System.gc()
    return materialized
