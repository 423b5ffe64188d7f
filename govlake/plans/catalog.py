"""Definitions of the 41 lakehouse tables, in dependency order."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from govlake.layers import bronze_history, bronze_logs, forecast, gold, silver
from govlake.operators.history import current
from govlake.plans.loads.base import Check, Table, View
from govlake.plans.loads.digests import distinct_values, latest_per_item
from govlake.plans.loads.from_feeds import DailyLog, History, KeyedLog
from govlake.plans.loads.from_tables import (
    DailySummary,
    EnrichedDailyLog,
    EnrichedKeyedLog,
    ProjectedLog,
    FullRefreshTable,
)
from govlake.reports import cost, load_checks
from govlake.sources.responses import call_failed, call_unusable
from govlake.storage.tables import Tally


def _count_report_by(*columns: str) -> Tally:
    return Tally(partial(load_checks.counts_by, columns=columns), "row_count")


def _run_stats_report_by(*columns: str) -> Tally:
    return Tally(partial(load_checks.run_stats, columns=columns), "runs")


def _daily_item_report(time: str) -> Tally:
    summarize = partial(load_checks.days_and_items, time=time)
    return Tally(summarize, "row_count", only_with=["date_id", "item_id", time])


_history = partial(History, report=load_checks.version_counts)
_lookup_history = partial(_history, skipped=call_failed, settings=["keep_skipped"])
_LIFECYCLE_SETTINGS = ("run_date", "active_days", "inactive_days")
_DATED_LOGS = ("fact_activity", "fact_refresh", "fact_item_job_history", "item_usage")

BRONZE = (
    _history(
        "bronze_capacities",
        bronze_history.capacities,
        ["capacity_scans"],
        versioning=bronze_history.CAPACITIES,
    ),
    _history(
        "bronze_workspaces",
        bronze_history.workspaces,
        ["workspace_scans"],
        versioning=bronze_history.WORKSPACES,
    ),
    _history(
        "bronze_items",
        bronze_history.items,
        ["item_scans"],
        versioning=bronze_history.ITEMS,
    ),
    _history(
        "bronze_gateways",
        bronze_history.gateways,
        ["gateway_pages"],
        versioning=bronze_history.GATEWAYS,
        skipped=call_unusable,
    ),
    _lookup_history(
        "bronze_datasources",
        bronze_history.datasources,
        ["datasource_lookups"],
        versioning=bronze_history.DATASOURCES,
    ),
    _lookup_history(
        "bronze_workspace_roles",
        bronze_history.workspace_roles,
        ["role_lookups"],
        versioning=bronze_history.WORKSPACE_ROLES,
    ),
    _lookup_history(
        "bronze_item_users",
        bronze_history.item_users,
        ["share_lookups"],
        versioning=bronze_history.ITEM_USERS,
    ),
    DailyLog(
        "bronze_activity_events",
        bronze_logs.activity_events,
        ["activity_log"],
        clustered_by=["workspace_id", "item_name", "activity", "user_id"],
        extracts=[bronze_logs.report_reads],
        tally=_count_report_by("ingestion_date", "activity"),
    ),
    KeyedLog(
        "bronze_refresh_history",
        bronze_logs.refresh_history,
        ["refresh_polls"],
        skipped=bronze_logs.never_refreshed,
        extracts=[bronze_logs.last_polls],
        tally=Tally(load_checks.refresh_status_counts, "refreshes"),
    ),
    KeyedLog(
        "bronze_job_history",
        bronze_logs.job_history,
        ["job_lookups"],
        skipped=call_failed,
        tally=Tally(load_checks.job_run_stats, "runs"),
    ),
    DailyLog(
        "bronze_item_metrics",
        bronze_logs.item_metrics,
        ["item_metrics"],
        clustered_by=["workspace_id", "item_id"],
        tally=Tally(load_checks.snapshot_totals, "items"),
    ),
    KeyedLog(
        "bronze_cu_buckets",
        bronze_logs.cu_buckets,
        ["cu_buckets"],
        tally=Tally(load_checks.bucket_totals, "buckets"),
    ),
)

SILVER = (
    FullRefreshTable("silver_capacities", silver.capacities, ["bronze_capacities"]),
    FullRefreshTable(
        "silver_workspaces",
        silver.workspaces,
        ["bronze_workspaces", "silver_capacities"],
        report=partial(load_checks.current_counts_by, columns=["is_trial_sku"]),
    ),
    FullRefreshTable(
        "silver_items",
        silver.items,
        ["bronze_items", "silver_workspaces"],
        report=partial(load_checks.current_counts_by, columns=["item_type"]),
    ),
    FullRefreshTable("silver_gateways", silver.gateways, ["bronze_gateways"]),
    FullRefreshTable(
        "silver_datasources", silver.datasources, ["bronze_datasources", "placed_items"]
    ),
    FullRefreshTable(
        "silver_workspace_roles",
        silver.workspace_roles,
        ["bronze_workspace_roles", "current_workspaces"],
    ),
    FullRefreshTable(
        "silver_item_users", silver.item_users, ["bronze_item_users", "placed_items"]
    ),
    EnrichedKeyedLog(
        "silver_activity_events",
        silver.activity_events,
        ["bronze_activity_events", "placed_items"],
        keys=["event_id"],
        tally=_count_report_by("activity", "is_failure"),
    ),
    EnrichedKeyedLog(
        "silver_refresh_history",
        silver.refresh_history,
        ["bronze_refresh_history", "placed_items"],
        keys=["refresh_id", "dataset_id"],
        tally=_run_stats_report_by("dataset_name", "is_failure"),
    ),
    EnrichedKeyedLog(
        "silver_job_history",
        silver.job_history,
        ["bronze_job_history", "current_workspaces"],
        keys=["job_id"],
        tally=_run_stats_report_by("item_name", "item_type", "is_failure"),
    ),
    EnrichedDailyLog(
        "silver_item_metrics",
        silver.item_metrics,
        ["bronze_item_metrics", "placed_items"],
        look_back=silver.last_metrics,
        report=cost.costliest_of_latest_snapshot,
    ),
    DailySummary(
        "silver_daily_utilization",
        silver.daily_utilization,
        ["bronze_cu_buckets"],
        time="window_start_time",
    ),
)

STAR_SCHEMA = (
    FullRefreshTable("dim_capacity", gold.dim_capacity, ["silver_capacities"]),
    FullRefreshTable("dim_workspace", gold.dim_workspace, ["silver_workspaces"]),
    FullRefreshTable("dim_item", gold.dim_item, ["current_items"]),
    FullRefreshTable(
        "dim_user",
        gold.dim_user,
        ["events"],
        digests={"events": distinct_values("user_id")},
    ),
    FullRefreshTable("dim_gateway", gold.dim_gateway, ["silver_gateways"]),
    ProjectedLog(
        "fact_activity",
        gold.fact_activity,
        ["events"],
        tally=_daily_item_report("creation_time"),
    ),
    ProjectedLog(
        "fact_refresh",
        gold.fact_refresh,
        ["refreshes"],
        tally=_daily_item_report("end_time"),
    ),
    ProjectedLog(
        "fact_item_job_history",
        gold.fact_item_job_history,
        ["job_runs"],
        tally=_daily_item_report("end_time"),
    ),
    ProjectedLog(
        "fact_capacity_consumption",
        gold.fact_capacity_consumption,
        ["metric_deltas"],
        tally=replace(_count_report_by("date_id"), only_with=["date_id"]),
    ),
    FullRefreshTable(
        "fact_capacity_utilization",
        gold.fact_capacity_utilization,
        ["silver_daily_utilization"],
    ),
    FullRefreshTable(
        "dim_date",
        gold.dim_date,
        [*_DATED_LOGS, "fact_capacity_utilization"],
        settings=["run_date"],
        digests=dict.fromkeys(_DATED_LOGS, distinct_values("date_id")),
        digests_from_reports=True,
    ),
    FullRefreshTable(
        "fact_item_lifecycle",
        gold.fact_item_lifecycle,
        ["dim_item", "fact_refresh", "fact_item_job_history", "fact_activity"],
        settings=_LIFECYCLE_SETTINGS,
        digests={
            "fact_refresh": latest_per_item("end_time"),
            "fact_item_job_history": latest_per_item("end_time"),
            "fact_activity": latest_per_item("creation_time"),
        },
        digests_from_reports=True,
        tally=_count_report_by("lifecycle_status"),
    ),
    FullRefreshTable(
        "bridge_item_datasource", gold.bridge_item_datasource, ["current_datasources"]
    ),
    FullRefreshTable(
        "bridge_workspace_access", gold.bridge_workspace_access, ["current_roles"]
    ),
    FullRefreshTable("bridge_item_access", gold.bridge_item_access, ["current_shares"]),
)

FORECAST = (
    FullRefreshTable(
        "fact_capacity_forecast",
        forecast.fact_capacity_forecast,
        ["fact_capacity_utilization"],
        settings=["horizon_weeks"],
        checks=[
            Check(load_checks.unreconciled_weeks, ["fact_capacity_utilization"]),
            Check(load_checks.broken_forecast_series),
        ],
    ),
    FullRefreshTable(
        "capacity_planning_summary",
        forecast.capacity_planning_summary,
        ["fact_capacity_utilization", "dim_capacity"],
        settings=["horizon_weeks"],
    ),
)

TABLES: dict[str, Table] = {
    table.name: table for table in (*BRONZE, *SILVER, *STAR_SCHEMA, *FORECAST)
}


def _job_runs(lookups: DataFrame) -> DataFrame:
    return silver.deduplicate_jobs(bronze_logs.parse_job_runs(lookups))


def _current_versions(name: str, entity: str) -> View:
    return View(
        name,
        current,
        [f"bronze_{entity}"],
        stored_in=[f"silver_{entity}"],
        from_stored=current,
    )


_VIEWS = (
    _current_versions("current_workspaces", "workspaces"),
    _current_versions("current_items", "items"),
    _current_versions("current_datasources", "datasources"),
    _current_versions("current_roles", "workspace_roles"),
    _current_versions("current_shares", "item_users"),
    View(
        "workspace_versions",
        bronze_history.WORKSPACES.one_per_day,
        ["bronze_workspaces"],
        stored_in=["silver_workspaces"],
    ),
    View(
        "placed_items",
        silver.items,
        ["bronze_items", "workspace_versions"],
        stored_in=["silver_items"],
    ),
    View(
        "events",
        silver.distinct_events,
        ["bronze_activity_events"],
        stored_in=["silver_activity_events"],
    ),
    View(
        "refreshes",
        silver.timed_refreshes,
        ["bronze_refresh_history"],
        stored_in=["silver_refresh_history"],
    ),
    View("job_runs", _job_runs, ["job_lookups"], stored_in=["silver_job_history"]),
    View(
        "metric_deltas",
        silver.metric_deltas,
        ["bronze_item_metrics"],
        stored_in=["silver_item_metrics"],
    ),
    View(
        "item_usage",
        gold.dated_metrics,
        ["bronze_item_metrics"],
        stored_in=["fact_capacity_consumption"],
    ),
    View(
        "items_with_lifecycle",
        gold.items_with_lifecycle,
        ["dim_item", "fact_refresh", "fact_item_job_history", "fact_activity"],
        settings=_LIFECYCLE_SETTINGS,
        stored_in=["dim_item", "fact_item_lifecycle"],
        from_stored=gold.items_with_stored_signals,
    ),
)

VIEWS: dict[str, View] = {view.name: view for view in _VIEWS}
