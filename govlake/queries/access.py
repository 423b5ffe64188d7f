"""Access, usage and lineage reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from govlake.layers.bronze_history import (
    DATASOURCES,
    GATEWAYS,
    ITEM_USERS,
    ITEMS,
    WORKSPACE_ROLES,
)
from govlake.layers.bronze_logs import last_polls, parse_refresh_polls, report_reads
from govlake.operators.history import change_log, state_as_of
from govlake.plans.lakehouse import open_tables
from govlake.queries.defaults import PAST_INVENTORY_DATE, RUN_DATE
from govlake.reports import access, lineage, principals


def effective_access(spark: SparkSession, folder: str) -> DataFrame:
    """List who can access each current item through a workspace role or a direct share."""
    tables = open_tables(spark, folder, reused=["dim_item"])
    return access.effective_access(
        tables["dim_item"],
        tables["bridge_workspace_access"],
        tables["bridge_item_access"],
    )


def access_as_of(
    spark: SparkSession, folder: str, day: date = PAST_INVENTORY_DATE
) -> DataFrame:
    """List who could access each item as of the end of the given day."""
    tables = open_tables(spark, folder, reused=["bronze_items"])
    history_tables = ("bronze_items", "bronze_workspace_roles", "bronze_item_users")
    return access.effective_access(
        *(state_as_of(tables[name], day) for name in history_tables)
    )


def access_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """List every grant, change and revocation of workspace roles and direct shares."""
    tables = open_tables(spark, folder)
    return access.access_change_log(
        WORKSPACE_ROLES.one_per_day(tables["bronze_workspace_roles"]),
        ITEM_USERS.one_per_day(tables["bronze_item_users"]),
    )


def activity_access_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Match each item activity event to the grant type that authorized it that day, if known."""
    tables = open_tables(spark, folder)
    return principals.activity_access_audit(
        tables["fact_activity"],
        ITEMS.one_per_day(tables["bronze_items"]),
        WORKSPACE_ROLES.one_per_day(tables["bronze_workspace_roles"]),
        ITEM_USERS.one_per_day(tables["bronze_item_users"]),
    )


def principal_access_review(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize access and last activity per user, group or application, across its aliases."""
    tables = open_tables(spark, folder, reused=["dim_item"])
    inputs = ("current_roles", "current_shares", "dim_item", "fact_activity")
    return principals.principal_access_review(*(tables[name] for name in inputs))


def unused_shares(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    after_days: int = access.UNUSED_AFTER_DAYS,
) -> DataFrame:
    """List direct shares unused by their grantee for over ``after_days`` days (default 45)."""
    tables = open_tables(spark, folder)
    return access.unused_shares(
        tables["current_shares"], tables["fact_activity"], run_date, after_days
    )


def ownerless_workspaces(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    after_days: int = access.UNUSED_AFTER_DAYS,
) -> DataFrame:
    """List workspaces that contain items but have no known active admin."""
    tables = open_tables(spark, folder)
    inputs = (
        "current_workspaces",
        "dim_item",
        "bridge_workspace_access",
        "fact_activity",
    )
    return access.ownerless_workspaces(
        *(tables[name] for name in inputs), run_date, after_days
    )


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly distinct users per workspace and for the tenant."""
    return access.approx_active_users(open_tables(spark, folder)["fact_activity"])


def gateway_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count the data sources, datasets and workspaces that currently depend on each gateway."""
    tables = open_tables(spark, folder)
    return lineage.gateway_dependencies(
        tables["bridge_item_datasource"], tables["dim_gateway"], tables["dim_item"]
    )


def gateway_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """List gateway additions, outages, recoveries, configuration changes and removals."""
    versions_df = open_tables(spark, folder)["silver_gateways"]
    return change_log(versions_df, GATEWAYS.keys, GATEWAYS.tracked)


def datasource_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """List data source additions, removals and connection changes for each dataset."""
    versions_df = DATASOURCES.one_per_day(
        open_tables(spark, folder)["bronze_datasources"]
    )
    return change_log(versions_df, DATASOURCES.keys, DATASOURCES.tracked)


def lineage_impact(spark: SparkSession, folder: str) -> DataFrame:
    """List the direct and transitive downstream dependants of each data store or dataset."""
    tables = open_tables(spark, folder)
    reads_df = tables.extracted("bronze_activity_events", report_reads)
    return lineage.lineage_impact(
        tables["bridge_item_datasource"], reads_df, tables["dim_item"]
    )


def stale_dependants(spark: SparkSession, folder: str) -> DataFrame:
    """List reports and datasets that are stale because an upstream refresh keeps failing."""
    tables = open_tables(spark, folder, reused=["dim_item"])
    items_df = tables["dim_item"]
    reads_df = tables.extracted("bronze_activity_events", report_reads)
    return lineage.stale_dependants(
        lineage.lineage_edges(tables["bridge_item_datasource"], reads_df, items_df),
        parse_refresh_polls(tables.extracted("bronze_refresh_history", last_polls)),
        items_df,
        tables["fact_activity"],
    )


def shared_source_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group datasets connected by shared data sources, for outage and migration planning."""
    return lineage.shared_source_groups(
        open_tables(spark, folder)["bridge_item_datasource"]
    )
