"""Reports on capacity cost and chargeback.

``usage`` holds rolling 14-day totals per item, which overlap and are not additive across dates.
``utilization`` holds additive usage per SKU and day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.layers import silver
from govlake.measures.definitions import MONTHLY_COST_USD, UTILIZATION_MEASURES
from govlake.measures.evaluation import evaluate
from govlake.operators.frames import union_by_name
from govlake.operators.joins import join_dimension
from govlake.operators.ordered import top_n

ROLLING_DAYS = 14
TOP_CONSUMERS = 20

_COST_TIE_BREAK = ("item_id", "billing_type", "artifact_kind", "sum_duration_s")


def latest_snapshot(df: DataFrame, date_column: str) -> DataFrame:
    """Return the rows with the latest date in ``date_column``."""
    return df.where(F.col(date_column) == df.agg(F.max(date_column)).scalar())


def latest_cu_by_item(usage: DataFrame) -> DataFrame:
    """Sum each item's rolling CU total across billing types in the latest snapshot."""
    latest_usage = latest_snapshot(usage, "date_id")
    return latest_usage.groupBy("item_id").agg(F.sum("sum_cu").alias("latest_cu"))


def costliest_of_latest_snapshot(
    metrics: DataFrame, count: int = TOP_CONSUMERS
) -> DataFrame:
    """Return the top ``count`` enriched metric rows in the latest snapshot by rolling CU total."""
    return _rank_by_cost(latest_snapshot(metrics, "ingestion_date"), count)


def _rank_by_cost(snapshot: DataFrame, count: int) -> DataFrame:
    sort_order = [F.desc_nulls_last("sum_cu"), *_COST_TIE_BREAK, "delta_cu"]
    return top_n(snapshot, sort_order, count).select(
        "place",
        "item_id",
        "item_name",
        "workspace_name",
        "billing_type",
        "artifact_kind",
        "sum_cu",
        "sum_duration_s",
        "delta_cu",
    )


def top_consumers(
    bronze_metrics: DataFrame, item_versions: DataFrame, count: int = TOP_CONSUMERS
) -> DataFrame:
    """Return the top ``count`` rows by CU in the latest snapshot, enriching only those items."""
    latest_date = bronze_metrics.agg(F.max("ingestion_date")).first()[0]
    snapshot = bronze_metrics.where(F.col("ingestion_date") == latest_date)
    top_rows = (
        snapshot.orderBy(F.desc_nulls_last("sum_cu"), "item_id")
        .select("item_id")
        .take(count)
    )
    top_item_metrics = bronze_metrics.where(
        F.col("item_id").isin([row.item_id for row in top_rows])
    )
    enriched = silver.with_item_names(
        silver.metric_deltas(top_item_metrics), item_versions
    )
    return _rank_by_cost(enriched.where(F.col("ingestion_date") == latest_date), count)


def cost_kpis(
    utilization: DataFrame, monthly_cost: float = MONTHLY_COST_USD
) -> DataFrame:
    """Return usage, interactive share and idle cost per SKU and month, with a grand total."""
    return evaluate(
        {"fact_capacity_utilization": utilization},
        list(UTILIZATION_MEASURES.measures),
        ["fact_capacity_utilization.sku", "dim_date.year_month"],
        with_total=True,
        monthly_cost=monthly_cost,
    )


def workspace_chargeback(
    usage: DataFrame,
    items: DataFrame,
    workspaces: DataFrame,
    monthly_cost: float = MONTHLY_COST_USD,
) -> DataFrame:
    """Allocate the monthly cost to workspaces by their items' share of CU in the latest snapshot.

    Retired or unknown items fall back to the workspace ID on the metric row. Rows without one are
    allocated to a null workspace, so the charges sum to the monthly cost.
    """
    costs = latest_snapshot(usage, "date_id")
    cu_share = F.try_divide("latest_cu", costs.agg(F.sum("sum_cu")).scalar())
    workspace_usage = (
        join_dimension(costs, items, "item_id", {"listed_in": "workspace_id"})
        .groupBy(F.coalesce("listed_in", "workspace_id").alias("workspace_id"))
        .agg(
            F.count_distinct("item_id").alias("metered_items"),
            F.sum("sum_cu").alias("latest_cu"),
        )
    )
    return join_dimension(
        workspace_usage, workspaces, "workspace_id", ["workspace_name"]
    ).select(
        "workspace_id",
        "workspace_name",
        "metered_items",
        "latest_cu",
        (100 * cu_share).alias("share_pct"),
        (monthly_cost * cu_share).alias("charge_usd"),
    )


def cu_by_item(usage: DataFrame, items: DataFrame) -> DataFrame:
    """Rank item names by rolling CU totals summed over all snapshots (a trend indicator only)."""
    trend = evaluate(
        {"fact_capacity_consumption": usage, "dim_item": items},
        ["total_cu_item_trend"],
        ["dim_item.item_name"],
    )
    return trend.orderBy(F.desc_nulls_last("total_cu_item_trend"), "item_name")


def cu_by_date(utilization: DataFrame, usage: DataFrame) -> DataFrame:
    """Return daily capacity usage with the rolling item total from that day's snapshot."""
    facts = union_by_name(
        utilization.selectExpr("date_id", "sum_cu", "buckets_captured"),
        usage.selectExpr("date_id", "sum_cu AS item_cu", "true AS is_item"),
    )
    daily_totals = facts.groupBy("date_id").agg(
        F.expr("sum(sum_cu) AS total_cu"),
        F.expr("coalesce(sum(buckets_captured), 0) AS buckets"),
        F.expr("sum(item_cu) AS total_cu_item"),
        F.expr("count(is_item) AS item_rows"),
    )
    return daily_totals.orderBy("date_id")


def cost_vs_usage(
    usage: DataFrame, activity: DataFrame, refreshes: DataFrame
) -> DataFrame:
    """Return each item's rolling CU total with daily and trailing 14-day event and refresh counts.

    The three fact tables are pre-aggregated to one row per item and day, so the window partition
    size is bounded by the number of dates, even for skewed items.
    """
    keys = ["item_id", "date_id"]
    facts = union_by_name(
        usage.selectExpr(*keys, "sum_cu", "true AS metered"),
        activity.selectExpr(*keys, "true AS event"),
        refreshes.selectExpr(*keys, "true AS refresh", "is_failure"),
    )
    daily_totals = facts.groupBy(*keys).agg(
        F.expr("count(metered) > 0 AS is_metered"),
        F.expr("sum(sum_cu) AS sum_cu"),
        F.expr("count(event) AS activity_events"),
        F.expr("count(refresh) AS refreshes"),
        F.expr("count_if(is_failure) AS failed_refreshes"),
    )
    trailing_window = f"""OVER (PARTITION BY item_id ORDER BY unix_date(date_id)
                        RANGE BETWEEN {ROLLING_DAYS} PRECEDING AND 1 PRECEDING)"""
    rolling_totals = daily_totals.selectExpr(
        "*",
        f"coalesce(sum(activity_events) {trailing_window}, 0) AS activity_events_14d",
        f"coalesce(sum(refreshes) {trailing_window}, 0) AS refreshes_14d",
    )
    return (
        rolling_totals.where("is_metered")
        .drop("is_metered")
        .withColumn("cu_per_event", F.try_divide("sum_cu", "activity_events_14d"))
    )
