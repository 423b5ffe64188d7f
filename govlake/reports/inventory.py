"""Inventory reports: item and workspace counts, point-in-time snapshots and daily trends."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlake.measures.definitions import ITEM_MEASURES
from govlake.measures.evaluation import evaluate
from govlake.operators.history import state_as_of
from govlake.operators.joins import join_dimension


def inventory_kpis(items: DataFrame) -> DataFrame:
    """Count items by role, for each workspace and for the whole tenant."""
    return evaluate(
        {"dim_item": items},
        list(ITEM_MEASURES.measures),
        ["dim_item.workspace_id"],
        with_total=True,
    )


def items_by_type(items: DataFrame) -> DataFrame:
    """Rank item types by item count. The unpartitioned window has only one row per type."""
    counts = evaluate({"dim_item": items}, ["total_items"], ["dim_item.item_type"])
    return counts.selectExpr(
        "*", "row_number() OVER (ORDER BY total_items DESC, item_type) AS place"
    )


def workspace_counts(workspaces: DataFrame) -> DataFrame:
    """Count workspaces by type, state and whether they are on a trial capacity."""
    grouped = workspaces.groupBy("workspace_type", "state", "is_trial_sku")
    return grouped.agg(F.expr("count(*) AS workspaces"))


def inventory_as_of(
    item_versions: DataFrame,
    workspace_versions: DataFrame,
    capacity_versions: DataFrame,
    day: date,
) -> DataFrame:
    """Return every item with its workspace and capacity as of the end of ``day``."""
    items = state_as_of(item_versions, day).select(
        "item_id", "item_name", "item_type", "state", "workspace_id", "valid_from"
    )
    capacity_columns = ["capacity_name", "sku", "is_trial_sku"]
    workspace_columns = ["workspace_name", "capacity_id"]
    workspaces = join_dimension(
        state_as_of(workspace_versions, day).select("workspace_id", *workspace_columns),
        state_as_of(capacity_versions, day),
        "capacity_id",
        capacity_columns,
    )
    return join_dimension(
        items, workspaces, "workspace_id", [*workspace_columns, *capacity_columns]
    )


def inventory_over_time(item_versions: DataFrame, end_date: Column) -> DataFrame:
    """Count items, active items and workspaces per item type for every day up to ``end_date``.

    Each version contributes +1 at ``valid_from`` and -1 at ``valid_to``. The counts are running
    totals of these deltas, so only the aggregates are exploded to daily rows, not the items.
    """
    deltas = item_versions.selectExpr(
        "item_type",
        "workspace_id",
        "state",
        "stack(2, valid_from, 1, valid_to, -1) AS (day, step)",
    ).where("day IS NOT NULL")
    per_workspace = (
        deltas.groupBy("item_type", "workspace_id", "day")
        .agg(
            F.expr("sum(step) AS item_step"),
            F.expr("sum(IF(state = 'Active', step, 0)) AS active_step"),
        )
        .selectExpr(
            "*",
            "sum(item_step) OVER (PARTITION BY item_type, workspace_id ORDER BY day) AS held",
        )
    )
    workspace_delta = (
        "IF(workspace_id IS NULL, 0, int(held > 0) - int(held - item_step > 0))"
    )
    per_type = per_workspace.groupBy("item_type", "day").agg(
        F.expr("sum(item_step) AS item_step"),
        F.expr("sum(active_step) AS active_step"),
        F.expr(f"sum({workspace_delta}) AS workspace_step"),
    )
    type_window = "OVER (PARTITION BY item_type ORDER BY day)"
    running_totals = per_type.selectExpr(
        "item_type",
        "day",
        f"lead(day) {type_window} AS next_step",
        f"sum(item_step) {type_window} AS total_items",
        f"sum(active_step) {type_window} AS active_items",
        f"sum(workspace_step) {type_window} AS workspaces",
    )
    return (
        running_totals.where("total_items > 0")
        .withColumn("through", F.coalesce(F.date_sub("next_step", 1), end_date))
        .selectExpr(
            "explode(sequence(day, through)) AS date_id",
            "item_type",
            "total_items",
            "active_items",
            "workspaces",
        )
    )
