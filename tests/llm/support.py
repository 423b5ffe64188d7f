"""Helpers for building small DataFrames for the corpus tests. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "id",
    "node",
    "size",
    "count",
    "spans",
    "part",
    "odd.name",
)


def make_df(spark, rows, schema: str) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to expose name collisions."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    table = pa.Table.from_struct_array(pa.array(rows, row_type))
    extra_cols = (
        F.lit(name).alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in table.column_names
    )
    return spark.createDataFrame(table, schema).repartition(3).select("*", *extra_cols)


def make_documents(spark, rows) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def collect_checked(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, asserting column names are unique and extra columns are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def tally(rows: list[dict], *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> list:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def min_id_per_component(ids: list, edges) -> list:
    """Return the minimum non-null ID in each row's connected component."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min((ids[n] for n in members if ids[n] is not None), default=None)
        for members in components
    ]
