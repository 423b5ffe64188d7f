"""Inventory, change history and cleanup reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from govlake.functions.times import utc_date
from govlake.layers.bronze_history import CAPACITIES, ITEMS, WORKSPACES
from govlake.operators.history import change_log
from govlake.plans.lakehouse import open_tables
from govlake.queries.defaults import PAST_INVENTORY_DATE, RUN_DATE
from govlake.reports import cleanup, inventory


def inventory_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, compute, data and presentation items per workspace and for the tenant."""
    return inventory.inventory_kpis(open_tables(spark, folder)["dim_item"])


def items_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Rank item types by item count."""
    return inventory.items_by_type(open_tables(spark, folder)["dim_item"])


def item_type_choices(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct item types available as filters for the refresh reports."""
    items_df = open_tables(spark, folder)["dim_item"]
    return items_df.select("item_type").distinct().orderBy("item_type")


def workspace_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count current workspaces by type, state and trial capacity."""
    return inventory.workspace_counts(open_tables(spark, folder)["dim_workspace"])


def inventory_as_of(
    spark: SparkSession, folder: str, day: date = PAST_INVENTORY_DATE
) -> DataFrame:
    """List items with their workspaces and capacities as of the given day."""
    tables = open_tables(spark, folder)
    return inventory.inventory_as_of(
        tables["bronze_items"],
        tables["bronze_workspaces"],
        tables["silver_capacities"],
        day,
    )


def inventory_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Count items per type and day, from the first scan to the last."""
    tables = open_tables(spark, folder)
    last_scan_date = utc_date(tables.last_fetch("bronze_items"))
    return inventory.inventory_over_time(tables["bronze_items"], last_scan_date)


def item_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """List when each item was created, changed, retired or restored, with old and new values."""
    versions_df = ITEMS.one_per_day(open_tables(spark, folder)["bronze_items"])
    return change_log(versions_df, ITEMS.keys, ITEMS.tracked)


def workspace_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """List when each workspace was created, renamed, moved to another capacity or removed."""
    versions_df = open_tables(spark, folder)["workspace_versions"]
    return change_log(versions_df, WORKSPACES.keys, WORKSPACES.tracked)


def capacity_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """List when each capacity was created, renamed, resized, paused or removed."""
    versions_df = open_tables(spark, folder)["silver_capacities"]
    return change_log(
        versions_df, CAPACITIES.keys, ["capacity_name", "sku", "region", "state"]
    )


def cleanup_kpis(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count items by lifecycle status, per workspace and for the tenant."""
    return cleanup.cleanup_kpis(
        open_tables(spark, folder, run_date)["items_with_lifecycle"]
    )


def items_by_lifecycle(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank lifecycle statuses by item count."""
    return cleanup.items_by_lifecycle(
        open_tables(spark, folder, run_date)["items_with_lifecycle"]
    )


def cleanup_list(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List items with their idle time and lifecycle status, sorted by idle time descending."""
    return cleanup.cleanup_list(
        open_tables(spark, folder, run_date)["items_with_lifecycle"]
    )


def idle_item_cost(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List items that consume capacity despite no recent refreshes, job runs or user activity."""
    tables = open_tables(spark, folder, run_date)
    return cleanup.idle_item_cost(tables["items_with_lifecycle"], tables["item_usage"])
