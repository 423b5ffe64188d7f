"""Foreign key relationships between the gold tables and their dimensions."""

from collections.abc import Collection
from dataclasses import dataclass


@dataclass(frozen=True)
class Relationship:
    """A foreign key from ``table.column`` to ``dimension.key``. Optional ones are opt-in."""

    table: str
    column: str
    dimension: str
    key: str
    optional: bool = False
    key_is_unique: bool = True

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


RELATIONSHIPS = (
    Relationship("dim_item", "workspace_id", "dim_workspace", "workspace_id"),
    Relationship("dim_workspace", "capacity_id", "dim_capacity", "capacity_id"),
    Relationship("fact_activity", "item_id", "dim_item", "item_id"),
    Relationship("fact_activity", "user_id", "dim_user", "user_key"),
    Relationship("fact_activity", "date_id", "dim_date", "date_id"),
    Relationship(
        "fact_activity", "workspace_id", "dim_workspace", "workspace_id", optional=True
    ),
    Relationship("fact_refresh", "item_id", "dim_item", "item_id"),
    Relationship("fact_refresh", "date_id", "dim_date", "date_id", optional=True),
    Relationship("fact_item_lifecycle", "item_id", "dim_item", "item_id"),
    Relationship("fact_capacity_consumption", "item_id", "dim_item", "item_id"),
    Relationship(
        "fact_capacity_consumption", "date_id", "dim_date", "date_id", optional=True
    ),
    Relationship(
        "fact_capacity_consumption",
        "workspace_id",
        "dim_workspace",
        "workspace_id",
        optional=True,
    ),
    Relationship("fact_capacity_utilization", "date_id", "dim_date", "date_id"),
    Relationship(
        "fact_capacity_utilization",
        "sku",
        "dim_capacity",
        "sku",
        optional=True,
        key_is_unique=False,
    ),
    Relationship("fact_capacity_forecast", "week_start_date", "dim_date", "date_id"),
    Relationship(
        "fact_capacity_forecast",
        "sku",
        "dim_capacity",
        "sku",
        optional=True,
        key_is_unique=False,
    ),
    Relationship(
        "capacity_planning_summary", "capacity_id", "dim_capacity", "capacity_id"
    ),
)


def find_join_paths(
    table: str, optional: Collection[str] = ()
) -> dict[str, tuple[Relationship, ...]]:
    """Return the join path from ``table`` to every reachable table, including itself.

    Uses the shortest path, so a requested direct relationship replaces the path via ``dim_item``.
    """
    if unknown := set(optional) - {link.name for link in RELATIONSHIPS}:
        raise ValueError(f"Unknown relationships: {sorted(unknown)}")
    active_links = [
        link for link in RELATIONSHIPS if not link.optional or link.name in optional
    ]
    paths = {table: ()}
    queue = [table]
    for source_table in queue:
        for link in active_links:
            if link.table == source_table and link.dimension not in paths:
                paths[link.dimension] = (*paths[source_table], link)
                queue.append(link.dimension)
    return paths
