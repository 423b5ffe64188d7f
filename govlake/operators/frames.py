"""Helpers for creating and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_frame(
    spark: SparkSession,
    records: Iterable[Mapping[str, object]],
    schema: StructType | str,
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, without starting a Python worker."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = F.from_json(F.lit(json.dumps(list(records))), ArrayType(row_type))
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return literal_frame(spark, [], schema).limit(0)
