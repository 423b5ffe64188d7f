"""Dataset refresh health reports. ``item_types`` filters a report to items of those types."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlake.measures.evaluation import evaluate

_HEALTH = ("total_refreshes", "failed_refreshes", "success_rate_pct", "avg_duration_s")


def refresh_kpis(
    refreshes: DataFrame,
    activity: DataFrame,
    items: DataFrame,
    run_date: date,
    item_types: Collection[str] = (),
) -> DataFrame:
    """Compute KPIs per item type and for the tenant. Unknown items count only in the total."""
    tables = {
        "fact_refresh": refreshes,
        "fact_activity": activity,
        "dim_item": items.withColumn("is_known", F.lit(True)),
    }
    measures = [
        *_HEALTH,
        "days_since_refresh",
        "distinct_publishers",
        "failed_color",
        "rate_color",
    ]
    # Include total_items so that types with no refreshes or activity still get a row.
    kpis = evaluate(
        tables,
        [*measures, "total_items"],
        ["dim_item.item_type", "dim_item.is_known"],
        _item_type_filter(item_types),
        with_total=True,
        run_date=run_date,
    )
    return kpis.where("is_total OR is_known").drop("is_known", "total_items")


def failures_by_item(
    refreshes: DataFrame, items: DataFrame, item_types: Collection[str] = ()
) -> DataFrame:
    """Return item names with failed refreshes, sorted by descending failure count."""
    failures = evaluate(
        {"fact_refresh": refreshes, "dim_item": items},
        ["failed_refreshes"],
        ["dim_item.item_name"],
        {"fact_refresh": "is_failure", **_item_type_filter(item_types)},
    )
    return failures.orderBy(F.desc("failed_refreshes"), "item_name")


def refresh_health(
    refreshes: DataFrame,
    items: DataFrame,
    workspaces: DataFrame,
    item_types: Collection[str] = (),
) -> DataFrame:
    """Report refreshes, failures, success rate and duration by current item and workspace name."""
    health = evaluate(
        {"fact_refresh": refreshes, "dim_item": items, "dim_workspace": workspaces},
        _HEALTH,
        ["dim_item.item_name", "dim_item.item_type", "dim_workspace.workspace_name"],
        _item_type_filter(item_types),
    )
    return health.orderBy(F.desc("failed_refreshes"), "item_name", "workspace_name")


def refresh_run_stats(refreshes: DataFrame, items: DataFrame) -> DataFrame:
    """Return the count and average duration of refreshes by dataset name and status."""
    stats = evaluate(
        {"fact_refresh": refreshes, "dim_item": items},
        ["total_refreshes", "avg_duration_s"],
        ["dim_item.item_name", "fact_refresh.status", "fact_refresh.is_failure"],
    )
    return stats.withColumnsRenamed(
        {"item_name": "dataset_name", "total_refreshes": "runs"}
    )


def _item_type_filter(item_types: Collection[str]) -> dict[str, Column]:
    return {"dim_item": F.col("item_type").isin(*item_types)} if item_types else {}
