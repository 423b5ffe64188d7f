"""Load the whole lakehouse, or a single table, from a feed folder into scratch space.

These queries are for exploration and ad hoc extracts. To persist the tables, call
``govlake.plans.daily.run_daily`` with your own folder, or pass ``lakehouse`` to ``daily_run``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from govlake.plans.catalog import BRONZE, SILVER, STAR_SCHEMA
from govlake.plans.daily import run_daily
from govlake.plans.lakehouse import Lakehouse
from govlake.queries.defaults import RUN_DATE
from govlake.sources.feeds import FeedFolder
from govlake.storage.scratch import scratch_folder


def daily_run(
    spark: SparkSession,
    feeds: str,
    lakehouse: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Update all 41 tables and return their row counts."""
    target = Lakehouse(spark, lakehouse or scratch_folder(spark))
    run_daily(FeedFolder(spark, feeds), target, run_date)
    return target.row_counts()


def gold_star_schema(
    spark: SparkSession, feeds: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the 15 star schema tables from persisted silver tables and return their row counts."""
    target = Lakehouse(spark, scratch_folder(spark))
    names = [table.name for table in (*BRONZE, *SILVER, *STAR_SCHEMA)]
    run_daily(FeedFolder(spark, feeds), target, run_date, only=names, rebuild=True)
    return target.row_counts(table.name for table in STAR_SCHEMA).drop("layer")


def _load(
    spark: SparkSession, feeds: str, *names: str, run_date: date | None = None
) -> DataFrame:
    """Write the named tables to scratch space and read back the last one."""
    target = Lakehouse(spark, scratch_folder(spark))
    run_daily(FeedFolder(spark, feeds), target, run_date, only=names, rebuild=True)
    return target.read(names[-1])


def bronze_capacities(spark: SparkSession, feeds: str) -> DataFrame:
    """Load the SCD2 history of capacities."""
    return _load(spark, feeds, "bronze_capacities")


def bronze_workspaces(spark: SparkSession, feeds: str) -> DataFrame:
    """Load the SCD2 history of workspaces: renames, capacity moves, state changes and deletes."""
    return _load(spark, feeds, "bronze_workspaces")


def bronze_items(spark: SparkSession, feeds: str) -> DataFrame:
    """Load the SCD2 history of items: renames, moves, state changes and deletes."""
    return _load(spark, feeds, "bronze_items")


def bronze_gateways(spark: SparkSession, feeds: str) -> DataFrame:
    """Load the SCD2 history of gateway health and settings, excluding key material."""
    return _load(spark, feeds, "bronze_gateways")


def bronze_datasources(spark: SparkSession, feeds: str) -> DataFrame:
    """Load the SCD2 history of each dataset's data source and gateway dependencies."""
    return _load(spark, feeds, "bronze_datasources")


def bronze_workspace_roles(spark: SparkSession, feeds: str) -> DataFrame:
    """Load the SCD2 history of workspace role assignments."""
    return _load(spark, feeds, "bronze_workspace_roles")


def bronze_item_users(spark: SparkSession, feeds: str) -> DataFrame:
    """Load the SCD2 history of direct item shares."""
    return _load(spark, feeds, "bronze_item_users")


def bronze_activity_events(spark: SparkSession, feeds: str) -> DataFrame:
    """Load typed audit events from one fetch per day, including the raw JSON."""
    return _load(spark, feeds, "bronze_activity_events")


def bronze_refresh_history(spark: SparkSession, feeds: str) -> DataFrame:
    """Load the first-seen record of each dataset refresh."""
    return _load(spark, feeds, "bronze_refresh_history")


def bronze_job_history(spark: SparkSession, feeds: str) -> DataFrame:
    """Load the first-seen record of each notebook or orchestration run."""
    return _load(spark, feeds, "bronze_job_history")


def bronze_item_metrics(spark: SparkSession, feeds: str) -> DataFrame:
    """Load daily snapshots of each item's rolling 14-day capacity usage."""
    return _load(spark, feeds, "bronze_item_metrics")


def bronze_cu_buckets(spark: SparkSession, feeds: str) -> DataFrame:
    """Load deduplicated 30-second buckets of capacity telemetry."""
    return _load(spark, feeds, "bronze_cu_buckets")


def silver_capacities(spark: SparkSession, feeds: str) -> DataFrame:
    """Load capacity versions at daily grain, with trial SKUs flagged."""
    return _load(spark, feeds, "bronze_capacities", "silver_capacities")


def silver_workspaces(spark: SparkSession, feeds: str) -> DataFrame:
    """Load workspace versions with the point-in-time capacity name and trial flag."""
    return _load(spark, feeds, "bronze_workspaces", "silver_workspaces")


def silver_items(spark: SparkSession, feeds: str) -> DataFrame:
    """Load item versions with point-in-time workspace and capacity attributes."""
    return _load(spark, feeds, "bronze_items", "silver_items")


def silver_gateways(spark: SparkSession, feeds: str) -> DataFrame:
    """Load gateway versions at daily grain."""
    return _load(spark, feeds, "bronze_gateways", "silver_gateways")


def silver_datasources(spark: SparkSession, feeds: str) -> DataFrame:
    """Load data source versions with the current dataset and workspace names."""
    return _load(spark, feeds, "bronze_datasources", "silver_datasources")


def silver_workspace_roles(spark: SparkSession, feeds: str) -> DataFrame:
    """Load role versions with the current workspace name."""
    return _load(spark, feeds, "bronze_workspace_roles", "silver_workspace_roles")


def silver_item_users(spark: SparkSession, feeds: str) -> DataFrame:
    """Load share versions with the current item and workspace names."""
    return _load(spark, feeds, "bronze_item_users", "silver_item_users")


def silver_activity_events(spark: SparkSession, feeds: str) -> DataFrame:
    """Load deduplicated audit events with item attributes and a failure flag, without raw JSON."""
    return _load(spark, feeds, "bronze_activity_events", "silver_activity_events").drop(
        "raw_json"
    )


def silver_refresh_history(spark: SparkSession, feeds: str) -> DataFrame:
    """Load refreshes with names, duration and a failure flag, without poll-level statistics."""
    refreshes = _load(spark, feeds, "bronze_refresh_history", "silver_refresh_history")
    return refreshes.drop(
        "refresh_count_7d",
        "refresh_failures_7d",
        "avg_duration_seconds_7d",
        "ingestion_ts",
    )


def silver_job_history(spark: SparkSession, feeds: str) -> DataFrame:
    """Load deduplicated job runs with the workspace name."""
    return _load(spark, feeds, "bronze_job_history", "silver_job_history").drop(
        "ingestion_ts"
    )


def silver_item_metrics(spark: SparkSession, feeds: str) -> DataFrame:
    """Load each item's main rolling totals with the CU delta and item and workspace names."""
    return _load(spark, feeds, "bronze_item_metrics", "silver_item_metrics").select(
        "item_id",
        "ingestion_date",
        "billing_type",
        "sum_cu",
        "workspace_id",
        "artifact_kind",
        "sum_duration_s",
        "count_operations",
        "delta_cu",
        "item_name",
        "workspace_name",
    )


def silver_daily_utilization(spark: SparkSession, feeds: str) -> DataFrame:
    """Load additive capacity usage and throttling peaks per SKU and day."""
    return _load(spark, feeds, "bronze_cu_buckets", "silver_daily_utilization")


def dim_capacity(spark: SparkSession, feeds: str) -> DataFrame:
    """Load the current capacities."""
    return _load(spark, feeds, "dim_capacity")


def dim_workspace(spark: SparkSession, feeds: str) -> DataFrame:
    """Load the current workspaces."""
    return _load(spark, feeds, "dim_workspace")


def dim_item(spark: SparkSession, feeds: str) -> DataFrame:
    """Load the current items, regardless of state."""
    return _load(spark, feeds, "dim_item")


def dim_user(spark: SparkSession, feeds: str) -> DataFrame:
    """Load all users that appear in the audit log."""
    return _load(spark, feeds, "dim_user")


def dim_date(spark: SparkSession, feeds: str, run_date: date = RUN_DATE) -> DataFrame:
    """Load a contiguous date dimension covering all fact dates plus 30 days."""
    return _load(spark, feeds, "dim_date", run_date=run_date)


def dim_gateway(spark: SparkSession, feeds: str) -> DataFrame:
    """Load the current gateways."""
    return _load(spark, feeds, "dim_gateway")


def fact_activity(spark: SparkSession, feeds: str) -> DataFrame:
    """Load one row per audit event, with date, item, user and workspace keys."""
    return _load(spark, feeds, "fact_activity")


def fact_refresh(spark: SparkSession, feeds: str) -> DataFrame:
    """Load one row per dataset refresh, with date key, duration and status."""
    return _load(spark, feeds, "fact_refresh")


def fact_item_job_history(spark: SparkSession, feeds: str) -> DataFrame:
    """Load one row per job run, with date key, duration and failure details."""
    return _load(spark, feeds, "fact_item_job_history")


def fact_capacity_consumption(spark: SparkSession, feeds: str) -> DataFrame:
    """Load rolling capacity usage per item and snapshot date (not additive across dates)."""
    return _load(spark, feeds, "fact_capacity_consumption")


def fact_capacity_utilization(spark: SparkSession, feeds: str) -> DataFrame:
    """Load additive capacity usage per SKU and day."""
    return _load(spark, feeds, "fact_capacity_utilization")


def fact_item_lifecycle(
    spark: SparkSession, feeds: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load current items classified by time since their last refresh, run or use."""
    return _load(spark, feeds, "fact_item_lifecycle", run_date=run_date)


def bridge_item_datasource(spark: SparkSession, feeds: str) -> DataFrame:
    """Load each dataset's current data source and gateway dependencies."""
    return _load(spark, feeds, "bridge_item_datasource")


def bridge_workspace_access(spark: SparkSession, feeds: str) -> DataFrame:
    """Load the current role assignments for each workspace."""
    return _load(spark, feeds, "bridge_workspace_access")


def bridge_item_access(spark: SparkSession, feeds: str) -> DataFrame:
    """Load the current direct shares for each item."""
    return _load(spark, feeds, "bridge_item_access")


def fact_capacity_forecast(spark: SparkSession, feeds: str) -> DataFrame:
    """Load weekly usage and a 52-week forecast per SKU, with a 95% interval and the CU limit."""
    return _load(spark, feeds, "fact_capacity_utilization", "fact_capacity_forecast")


def capacity_planning_summary(spark: SparkSession, feeds: str) -> DataFrame:
    """Load growth, headroom, saturation date and confidence for each capacity."""
    return _load(
        spark,
        feeds,
        "fact_capacity_utilization",
        "dim_capacity",
        "capacity_planning_summary",
    )
