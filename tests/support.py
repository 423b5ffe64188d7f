"""Test helpers for building small inputs and comparing results."""

import inspect
import math
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from govlake.queries import expected
from govlake.sources.schemas import FEED_SCHEMAS


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 1 March 2025."""
    return date(2025, 3, 1) + timedelta(number - 1)


def fetch_time(number: int, hour: int = 6) -> datetime:
    """Return the UTC timestamp of a fetch on ``day(number)``."""
    return utc_time(f"{day(number)}T{hour:02d}:00")


def _to_arrow(rows: Iterable[Mapping | tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow(rows, schema))


def make_feed(
    spark: SparkSession, name: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return make_df(spark, FEED_SCHEMAS[name], rows)


def write_feed_file(
    folder: Path | str, name: str, rows: Iterable[Mapping | tuple]
) -> None:
    """Atomically add one Parquet file to a feed, as the collector would."""
    feed_dir = Path(folder) / f"{name}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    staging_path = feed_dir / "_landing"
    pq.write_table(_to_arrow(rows, FEED_SCHEMAS[name]), staging_path)
    staging_path.rename(feed_dir / f"{uuid.uuid4().hex}.parquet")


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and normalizing timestamps to UTC."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    arrays = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in result.columns
    ]
    return list(zip(*(column.to_pylist() for column in arrays), strict=True))


def records(df: DataFrame) -> list[dict]:
    return [dict(zip(df.columns, row, strict=True)) for row in collect_tuples(df)]


def duckdb_result(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in FEED_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def expected_result(folder: str, name: str) -> pa.Table:
    return duckdb_result(folder, expected.build_statement(name))


def assert_same_rows(
    actual: DataFrame | list[tuple], reference: DataFrame | pa.Table | list
) -> None:
    """Assert that rows match in any order, allowing for floating-point summation error."""
    if isinstance(reference, pa.Table):
        assert actual.columns == reference.column_names
    actual_rows, expected_rows = (
        sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=_sort_key)
        for rows in (actual, reference)
    )
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> tuple:
    is_numeric = [isinstance(value, int | float) for value in row]
    non_numeric = [
        (v is None, str(v))
        for v, numeric in zip(row, is_numeric, strict=True)
        if not numeric
    ]
    integers = [value for value in row if isinstance(value, int)]
    return (
        is_numeric,
        non_numeric,
        integers,
        [round(value, 4) for value in row if isinstance(value, float)],
    )


def _values_equal(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-6)
    return type(got) is type(want) and got == want


def run_checks_concurrently(
    request, check: Callable[..., None]
) -> dict[object, Future]:
    """Run ``check`` concurrently for each selected test that uses the calling fixture.

    ``check`` receives the test parameters named in its signature, and the returned futures are
    keyed by their values. On small inputs Spark's runtime is dominated by single-threaded query
    planning, so this is several times faster than running the checks sequentially.
    """
    param_names = inspect.signature(check).parameters
    cases = {
        itemgetter(*param_names)(test.callspec.params): [
            test.callspec.params[name] for name in param_names
        ]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    }
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {key: pool.submit(check, *args) for key, args in cases.items()}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, excluding the initial AQE plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rpartition("\n+- == Initial Plan ==")[0] or plan


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_records_written(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_records_written(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_records_written(node.plan())
        children = node.children()
        child_total = sum(
            sum_records_written(children.apply(i)) for i in range(children.size())
        )
        if node.nodeName() == "Exchange":
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    df.collect()
    return sum_records_written(df._jdf.queryExecution().executedPlan())
