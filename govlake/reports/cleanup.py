"""Reports on cleanup candidates. The ``items`` input must include the lifecycle columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.layers.gold import ACTIVE
from govlake.measures.definitions import LIFECYCLE_MEASURES
from govlake.measures.evaluation import evaluate
from govlake.reports.cost import latest_cu_by_item


def cleanup_kpis(items: DataFrame) -> DataFrame:
    """Count items by lifecycle status for each workspace, with a tenant total."""
    return evaluate(
        {"fact_item_lifecycle": items},
        list(LIFECYCLE_MEASURES.measures),
        ["fact_item_lifecycle.workspace_id"],
        with_total=True,
    )


def items_by_lifecycle(items: DataFrame) -> DataFrame:
    """Count items by lifecycle status, sorted by descending count."""
    counts = evaluate(
        {"fact_item_lifecycle": items},
        ["tracked_items"],
        ["fact_item_lifecycle.lifecycle_status"],
    )
    return counts.orderBy(F.desc("tracked_items"), "lifecycle_status")


def cleanup_list(items: DataFrame) -> DataFrame:
    """List items by name, longest idle first, deduplicated on the output columns."""
    item_details = items.select(
        "item_name",
        "item_type",
        "last_seen_date",
        "days_since_last_seen",
        "lifecycle_status",
    )
    return item_details.distinct().orderBy(
        F.desc_nulls_last("days_since_last_seen"), "item_name", "last_seen_date"
    )


def idle_item_cost(items: DataFrame, usage: DataFrame) -> DataFrame:
    """Return idle items that consume capacity, with their share of CU in the latest snapshot."""
    costs = latest_cu_by_item(usage)
    snapshot_total = costs.agg(F.sum("latest_cu")).scalar()
    idle_items = items.where(F.col("lifecycle_status") != ACTIVE)
    return idle_items.join(costs.where("latest_cu > 0"), "item_id").select(
        "item_id",
        "item_name",
        "item_type",
        "workspace_id",
        "lifecycle_status",
        "days_since_last_seen",
        "latest_cu",
        F.try_divide(F.col("latest_cu") * 100, snapshot_total).alias("share_pct"),
    )
