"""Gold star schema: six dimensions, six facts and three bridge tables, using natural keys.

Dimensions and bridges hold the current versions, regardless of state. Facts that reference retired
or unknown items are retained.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.functions.times import calendar_attributes, utc_date
from govlake.operators.frames import union_by_name
from govlake.operators.history import current

CALENDAR_LEAD_DAYS = 30

# Lifecycle statuses, and the maximum idle days for Active and Inactive.
ACTIVE = "Active"
INACTIVE = "Inactive"
CLEANUP_CANDIDATE = "Cleanup Candidate"
NO_ACTIVITY = "No Activity Recorded"
ACTIVE_DAYS = 45
INACTIVE_DAYS = 60


def dim_capacity(capacities: DataFrame) -> DataFrame:
    """Return the current capacities."""
    return current(capacities).select(
        "capacity_id", "capacity_name", "sku", "region", "state", "is_trial_sku"
    )


def dim_workspace(workspaces: DataFrame) -> DataFrame:
    """Return the current workspaces, with the trial flag as of ``valid_from``."""
    return current(workspaces).select(
        "workspace_id",
        "workspace_name",
        "workspace_type",
        "capacity_id",
        "state",
        "is_trial_sku",
    )


def dim_item(items: DataFrame) -> DataFrame:
    """Return the current items, with type and description as of ``valid_from``."""
    return current(items).select(
        "item_id", "item_name", "item_type", "workspace_id", "state", "description"
    )


def dim_gateway(gateways: DataFrame) -> DataFrame:
    """Return the current gateways."""
    return current(gateways).select(
        "gateway_id", "display_name", "type", "gateway_status"
    )


def dim_user(events: DataFrame) -> DataFrame:
    """Return the distinct users in the audit log, without normalizing their ids."""
    users = events.select("user_id").dropna().distinct()
    return users.selectExpr("user_id AS user_key", "user_id AS user_email")


def dim_date(
    *facts: DataFrame, run_date: date, lead_days: int = CALENDAR_LEAD_DAYS
) -> DataFrame:
    """Build a calendar from the facts' earliest ``date_id`` to ``lead_days`` after their latest.

    If no fact has a date, the calendar starts on the run date.
    """
    bounds = union_by_name(*(fact.select("date_id") for fact in facts)).agg(
        F.coalesce(F.min("date_id"), F.lit(run_date)).alias("first_day"),
        F.coalesce(F.max("date_id"), F.lit(run_date)).alias("last_day"),
    )
    days = F.sequence("first_day", F.date_add("last_day", lead_days))
    calendar = bounds.select(F.explode(days).alias("date_id"))
    return calendar.withColumns(calendar_attributes("date_id"))


def fact_activity(events: DataFrame) -> DataFrame:
    """Return one row per audit event, with its UTC creation date as ``date_id``."""
    return events.select(
        "event_id",
        "creation_time",
        utc_date("creation_time").alias("date_id"),
        "activity",
        "user_id",
        F.col("object_id").alias("item_id"),
        "workspace_id",
        "refresh_type",
        "result_status",
        "is_failure",
    )


def fact_refresh(refreshes: DataFrame) -> DataFrame:
    """Return one row per dataset refresh."""
    return _build_run_fact(
        refreshes,
        ids=["refresh_id", "dataset_id AS item_id"],
        details=["refresh_type", "status", "is_failure", "error_json"],
    )


def fact_item_job_history(jobs: DataFrame) -> DataFrame:
    """Return one row per notebook or orchestration run."""
    return _build_run_fact(
        jobs,
        ids=["job_id", "item_id", "workspace_id"],
        details=[
            "job_type",
            "invoke_type",
            "status",
            "is_failure",
            "failure_error_code",
            "failure_message",
        ],
    )


def _build_run_fact(runs: DataFrame, ids: list[str], details: list[str]) -> DataFrame:
    """Build a fact table of runs, with each run's UTC start date as ``date_id``."""
    dated = runs.withColumn("date_id", utc_date("start_time"))
    return dated.selectExpr(
        *ids, "date_id", "start_time", "end_time", "duration_seconds", *details
    )


def dated_metrics(metrics: DataFrame) -> DataFrame:
    """Use the ingestion date as the ``date_id`` of each rolling total."""
    return metrics.withColumnRenamed("ingestion_date", "date_id")


def fact_capacity_consumption(metrics: DataFrame) -> DataFrame:
    """Return rolling 14-day totals per item and day. They overlap, so are not additive over days."""
    return dated_metrics(metrics).select(
        "item_id",
        "workspace_id",
        "date_id",
        "artifact_kind",
        "billing_type",
        "sum_cu",
        "sum_duration_s",
        "delta_cu",
        "count_operations",
        "count_successful_operations",
        "count_failure_operations",
        "count_cancelled_operations",
        "count_rejected_operations",
        "count_users",
    )


def fact_capacity_utilization(daily_utilization: DataFrame) -> DataFrame:
    """Return additive usage per SKU and day. Silver already has the right grain and schema."""
    return daily_utilization


def items_with_lifecycle(
    items: DataFrame,
    refreshes: DataFrame,
    jobs: DataFrame,
    activity: DataFrame,
    *,
    run_date: date,
    active_days: int = ACTIVE_DAYS,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Add each item's latest refresh, job and activity times, and derive its lifecycle status.

    Failed runs count as activity; unfinished runs do not.
    """
    signals = ["last_refresh_date", "last_job_date", "last_activity_date"]
    latest = (
        union_by_name(
            refreshes.selectExpr("item_id", "end_time AS last_refresh_date"),
            jobs.selectExpr("item_id", "end_time AS last_job_date"),
            activity.selectExpr("item_id", "creation_time AS last_activity_date"),
        )
        .groupBy("item_id")
        .agg(*(F.max(signal).alias(signal) for signal in signals))
    )
    df = items.join(latest, "item_id", "left").withColumn(
        "last_seen_date", F.greatest(*signals)
    )
    return _with_lifecycle_status(df, run_date, active_days, inactive_days)


def items_with_stored_signals(
    items: DataFrame, lifecycle: DataFrame, **settings
) -> DataFrame:
    """Recompute ``items_with_lifecycle`` from the stored fact, regardless of its run date."""
    return _with_lifecycle_status(items.join(lifecycle, "item_id"), **settings)


def _with_lifecycle_status(
    df: DataFrame, run_date: date, active_days: int, inactive_days: int
) -> DataFrame:
    status_sql = f"""
        CASE WHEN last_seen_date IS NULL THEN '{NO_ACTIVITY}'
             WHEN days_since_last_seen <= {active_days} THEN '{ACTIVE}'
             WHEN days_since_last_seen <= {inactive_days} THEN '{INACTIVE}'
             ELSE '{CLEANUP_CANDIDATE}' END"""
    idle_days = F.datediff(F.lit(run_date), utc_date("last_seen_date"))
    with_idle_days = df.withColumn("days_since_last_seen", idle_days)
    return with_idle_days.withColumn("lifecycle_status", F.expr(status_sql))


def fact_item_lifecycle(
    items: DataFrame,
    refreshes: DataFrame,
    jobs: DataFrame,
    activity: DataFrame,
    **settings,
) -> DataFrame:
    """Return only the item id and lifecycle columns. Settings go to ``items_with_lifecycle``."""
    return items_with_lifecycle(
        items.select("item_id"), refreshes, jobs, activity, **settings
    )


def bridge_item_datasource(datasources: DataFrame) -> DataFrame:
    """Return each dataset's current data sources. Cloud sources have no gateway."""
    return current(datasources).selectExpr(
        "dataset_id AS item_id",
        "datasource_id",
        "datasource_type",
        "gateway_id",
        "connection_details_json",
    )


def bridge_workspace_access(roles: DataFrame) -> DataFrame:
    """Return each workspace's current role assignments."""
    return current(roles).select(
        "workspace_id",
        "principal_id",
        "principal_display_name",
        "principal_type",
        "user_principal_name",
        "group_type",
        "role",
    )


def bridge_item_access(shares: DataFrame) -> DataFrame:
    """Return each item's current direct shares."""
    return current(shares).select(
        "item_id",
        "principal_identifier",
        "principal_display_name",
        "principal_type",
        "email_address",
        "access_right",
    )
