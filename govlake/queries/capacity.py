"""Capacity cost, utilization and forecast reports."""

from pyspark.sql import DataFrame, SparkSession

from govlake.layers import forecast
from govlake.learning.cost_anomalies import score_usage_changes
from govlake.measures.definitions import MONTHLY_COST_USD
from govlake.plans.lakehouse import Tables, open_tables
from govlake.plans.loads.base import require_no_violations
from govlake.reports import capacity, cost, failures, load_checks, workload
from govlake.storage.scratch import materialize


def top_consumers(
    spark: SparkSession, folder: str, count: int = cost.TOP_CONSUMERS
) -> DataFrame:
    """Return the most expensive items in the latest usage snapshot."""
    tables = open_tables(spark, folder)
    return cost.top_consumers(
        tables["bronze_item_metrics"], tables["placed_items"], count
    )


def cost_kpis(
    spark: SparkSession, folder: str, monthly_cost: float = MONTHLY_COST_USD
) -> DataFrame:
    """Compute capacity usage, interactive share and idle cost per SKU and month, and overall."""
    return cost.cost_kpis(
        open_tables(spark, folder)["fact_capacity_utilization"], monthly_cost
    )


def workspace_chargeback(
    spark: SparkSession, folder: str, monthly_cost: float = MONTHLY_COST_USD
) -> DataFrame:
    """Allocate the monthly cost to workspaces based on their items' capacity usage."""
    tables = open_tables(spark, folder)
    return cost.workspace_chargeback(
        tables["item_usage"],
        tables["dim_item"],
        tables["current_workspaces"],
        monthly_cost,
    )


def cu_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Rank item names by rolling capacity usage across all snapshots."""
    tables = open_tables(spark, folder)
    return cost.cu_by_item(tables["item_usage"], tables["dim_item"])


def cu_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily capacity usage alongside the rolling item total captured that day."""
    tables = open_tables(spark, folder)
    return cost.cu_by_date(tables["fact_capacity_utilization"], tables["item_usage"])


def cost_vs_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each item's rolling capacity usage per day with its activity and refreshes."""
    tables = open_tables(spark, folder)
    return cost.cost_vs_usage(
        tables["item_usage"], tables["fact_activity"], tables["fact_refresh"]
    )


def cost_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Score each item's rolling capacity usage against its recent history and flag anomalies."""
    return score_usage_changes(open_tables(spark, folder)["item_usage"])


def capacity_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize workspaces, items, refreshes, activity and cost per capacity, flagging trials."""
    tables = open_tables(spark, folder)
    return capacity.capacity_scorecard(
        tables["dim_capacity"],
        tables["current_workspaces"],
        tables["dim_item"],
        tables["fact_refresh"],
        tables["fact_activity"],
        tables["item_usage"],
    )


def throttling_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """List contiguous throttling periods per SKU, with their severity."""
    return capacity.throttling_episodes(open_tables(spark, folder)["bronze_cu_buckets"])


def throttling_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare refresh and job failures and durations on throttled and unthrottled days, per SKU."""
    tables = open_tables(spark, folder)
    return workload.throttling_impact(
        _runs_with_capacity(tables),
        tables["bronze_capacities"],
        tables["fact_capacity_utilization"],
    )


def run_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute peak refresh and job concurrency per capacity and day."""
    return workload.run_concurrency(_runs_with_capacity(open_tables(spark, folder)))


def approx_cu_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate typical and peak 30-second load per SKU and week, to inform downsizing."""
    return capacity.approx_cu_percentiles(
        open_tables(spark, folder)["bronze_cu_buckets"]
    )


def capacity_rightsizing(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend whether to scale each SKU up or down, and to which size."""
    return capacity.capacity_rightsizing(
        open_tables(spark, folder)["bronze_cu_buckets"]
    )


def weekly_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return usage per SKU and week, reconciled against the daily totals and raw buckets."""
    tables = open_tables(spark, folder)
    daily_df = materialize(tables["silver_daily_utilization"])
    weekly_df = forecast.weekly_usage(daily_df)
    mismatches_df = load_checks.unreconciled_weeks(
        weekly_df, daily_df, tables["bronze_cu_buckets"]
    )
    require_no_violations(mismatches_df, "Weekly, daily and bucket totals differ")
    return weekly_df


def capacity_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each SKU's weekly usage and report the goodness of fit."""
    return forecast.trend_fit(open_tables(spark, folder)["fact_capacity_utilization"])


def trend_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each observed week's residual from its SKU's trend."""
    return forecast.trend_residuals(
        open_tables(spark, folder)["fact_capacity_utilization"]
    )


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest forecasts from earlier cutoffs against the weeks observed since."""
    return forecast.backtest(open_tables(spark, folder)["fact_capacity_utilization"])


def forecast_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return tenant-wide actual usage, forecast, forecast interval and capacity limit per week."""
    return capacity.forecast_by_week(
        open_tables(spark, folder)["fact_capacity_forecast"]
    )


def planning_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute capacity planning KPIs per capacity name and for the tenant."""
    tables = open_tables(
        spark, folder, reused=["fact_capacity_utilization", "dim_capacity"]
    )
    return capacity.planning_kpis(
        tables["capacity_planning_summary"], tables["dim_capacity"]
    )


def _runs_with_capacity(tables: Tables) -> DataFrame:
    runs_df = failures.all_runs(tables["fact_refresh"], tables["fact_item_job_history"])
    return workload.with_capacity_of_the_day(
        runs_df, tables["bronze_items"], tables["bronze_workspaces"]
    )
