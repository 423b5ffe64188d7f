"""Ad hoc queries against the star schema."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from govlake.measures.definitions import MEASURES, MONTHLY_COST_USD
from govlake.measures.evaluation import evaluate
from govlake.measures.matrix import Cell, evaluate_matrix
from govlake.plans.lakehouse import open_tables
from govlake.queries.defaults import RUN_DATE

_SHARED_TABLES = (
    "dim_item",
    "dim_workspace",
    "silver_capacities",
    "fact_capacity_utilization",
)
_MATRIX_TABLES = (
    *_SHARED_TABLES,
    "fact_activity",
    "fact_refresh",
    "bronze_item_metrics",
)
_MATRIX_LABELS = {
    "by_region": "dim_capacity.region",
    "by_item_type": "dim_item.item_type",
    "by_month": "dim_date.year_month",
}
_MATRIX_CELLS = {
    "total_items": Cell("total_items"),
    "distinct_publishers": Cell("distinct_publishers"),
    "total_refreshes": Cell("total_refreshes"),
    "refreshes_by_date": Cell("total_refreshes", links=["fact_refresh.date_id"]),
    "total_cu_item_trend": Cell("total_cu_item_trend"),
    "total_cu_item_by_date": Cell("total_cu_item_by_date"),
    "total_cu": Cell("total_cu"),
}


def measure_query(
    spark: SparkSession,
    folder: str,
    measures: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = ("dim_capacity.sku",),
    where: Mapping[str, str] | None = None,
    links: Sequence[str] = ("fact_capacity_utilization.sku",),
    run_date: date = RUN_DATE,
    monthly_cost: float = MONTHLY_COST_USD,
) -> DataFrame:
    """Evaluate measures with grouping, filters and a grand total (default: all measures per SKU)."""
    tables = open_tables(spark, folder, run_date, reused=_SHARED_TABLES)
    return evaluate(
        tables,
        measures,
        by,
        where,
        links=links,
        with_total=bool(by),
        run_date=run_date,
        monthly_cost=monthly_cost,
    )


def measure_matrix(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate items, users, refreshes and usage by all region, item type and month combinations."""
    tables = open_tables(spark, folder, run_date, reused=_MATRIX_TABLES)
    return evaluate_matrix(tables, _MATRIX_CELLS, _MATRIX_LABELS, run_date=run_date)
