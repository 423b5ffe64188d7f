"""Load only the three inventory history tables, for example whenever new pages have landed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from govlake.operators.frames import union_by_name
from govlake.plans.daily import Status, run_daily
from govlake.plans.lakehouse import Lakehouse
from govlake.sources.feeds import FeedFolder

# The entity ID and name columns of each history table.
HISTORIES = {
    "bronze_capacities": ("capacity_id", "display_name"),
    "bronze_workspaces": ("workspace_id", "workspace_name"),
    "bronze_items": ("item_id", "item_name"),
}


@dataclass(frozen=True)
class InventoryLoadResult:
    """The point-in-time result of an inventory load, unaffected by later loads."""

    changed: bool
    versions: DataFrame
    """The stored versions from all three history tables, in a common schema."""
    held_back: DataFrame
    """The snapshots that are still incomplete, each with the reason."""


def load_inventory(feeds: FeedFolder, lakehouse: Lakehouse) -> InventoryLoadResult:
    """Merge only complete snapshots, so a failed or late page never expires a record.

    A snapshot that completes after newer ones were merged is backfilled in chronological order.
    """
    outcomes = run_daily(feeds, lakehouse, only=HISTORIES)
    versions = (
        lakehouse.read(table).selectExpr(
            f"'{table}' AS table_name",
            f"{id_col} AS entity_id",
            f"{name_col} AS entity_name",
            "state",
            "ingestion_ts",
            "valid_from",
            "valid_to",
            "is_current",
        )
        for table, (id_col, name_col) in HISTORIES.items()
    )
    changed = any(outcome.status is Status.LOADED for outcome in outcomes.values())
    return InventoryLoadResult(changed, union_by_name(*versions), feeds.held_back())
