"""Access audit and access review reports for principals.

Roles, shares and the audit log each identify principals by ID or email address, with inconsistent
casing. These reports join the three on those lowercased *aliases*. Groups are not expanded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlake.functions.text import empty_to_null
from govlake.operators.frames import union_by_name
from govlake.operators.graph import connected_components
from govlake.operators.history import covered_periods, with_gaps
from govlake.operators.joins import join_dimension
from govlake.operators.salting import Salting
from govlake.reports.access import ADMIN_ROLE
from govlake.storage.scratch import materialize

ROLE_ALIASES = ("principal_id", "user_principal_name")
SHARE_ALIASES = ("graph_id", "principal_identifier")
# Principal types with no membership data in any feed; "None" means the whole organisation.
GROUP_PRINCIPAL_TYPES = ("Group", "None")
# Marker that the directory adds to the address of an external guest user.
GUEST_MARKER = "#ext#"

_IS_NON_EMPTY_PERIOD = "valid_to IS NULL OR valid_from < valid_to"


def activity_access_audit(
    activity: DataFrame, items: DataFrame, roles: DataFrame, shares: DataFrame
) -> DataFrame:
    """Return user events on listed items, with the user's access ``basis`` as of the event date.

    The basis is the first match of: ``workspace`` (the user has a role), ``direct`` (the user has a
    share), ``unverified`` (a group grant may include the user) and ``none``. Items, roles and shares
    are history tables with one version per day.

    Grants change far less often than events occur, so the date range from a user's first to last
    event on an item is split into periods with a constant basis, and events are joined once to those
    periods. Users are joined only to their own grants, regardless of how many other grantees exist.
    """
    columns = ["event_id", "date_id", "activity", "user_id", "item_id"]
    events = materialize(
        activity.select(*columns).dropna(subset=["date_id", "user_id", "item_id"])
    )
    events = events.withColumn("use", _grant_key("item_id", F.lower("user_id"))).drop(
        "item_id"
    )
    grants = union_by_name(
        _grant_periods(roles, "workspace_id", ROLE_ALIASES),
        _grant_periods(shares, "item_id", SHARE_ALIASES),
    )
    grants = with_gaps(covered_periods(grants, ["granted"]), ["granted"])

    usage_periods = events.groupBy("use").agg(
        F.min("date_id").alias("valid_from"),
        F.date_add(F.max("date_id"), 1).alias("valid_to"),
    )
    periods = _access_basis_periods(usage_periods, _item_periods(items, grants), grants)
    salting = Salting.measure(events, "use", spread_by=["event_id", "date_id"])
    audit_cols = ["workspace_id", "basis"]
    joined = join_dimension(
        events,
        periods,
        "use",
        audit_cols,
        as_of="date_id",
        salting=salting,
        how="inner",
    )
    return joined.withColumn("item_id", F.col("use.object")).select(
        *columns, *audit_cols
    )


def _item_periods(items: DataFrame, grants: DataFrame) -> DataFrame:
    """Return each item's workspace and group access flag by period. Both apply to all its users."""
    valid_items = items.where("valid_from IS NOT NULL").where(_IS_NON_EMPTY_PERIOD)
    periods = covered_periods(valid_items, ["item_id", "workspace_id"])
    group_grants = grants.where("granted.holder IS NULL")
    no_holder = F.lit(None).cast("string")
    shared = _flag_granted_periods(
        periods, _grant_key("item_id", no_holder), group_grants, "group_share"
    )
    flagged = _flag_granted_periods(
        shared, _grant_key("workspace_id", no_holder), group_grants, "group_role"
    )
    return flagged.withColumn("group_grant", F.expr("group_share OR group_role"))


def _access_basis_periods(
    usage_periods: DataFrame, item_periods: DataFrame, grants: DataFrame
) -> DataFrame:
    """Split each usage period at every date where its workspace or access ``basis`` may change."""
    user_grants = grants.where("granted.holder IS NOT NULL")
    shares = user_grants.where("granted.scope = 'item_id'")
    roles = user_grants.where("granted.scope = 'workspace_id'")
    usage = _flag_granted_periods(usage_periods, F.col("use"), shares, "own_share")
    usage = usage.withColumn("item_id", F.col("use.object"))
    joined = _intersect_periods(
        usage, item_periods, "item_id", ["workspace_id", "group_grant"], how="inner"
    )
    role_key = _grant_key("workspace_id", F.col("use.holder"))
    return _flag_granted_periods(joined, role_key, roles, "own_role").selectExpr(
        "*",
        """CASE WHEN own_role THEN 'workspace'
                WHEN own_share THEN 'direct'
                WHEN group_grant THEN 'unverified'
                ELSE 'none' END AS basis""",
    )


def _flag_granted_periods(
    periods: DataFrame, key: Column, grants: DataFrame, flag_col: str
) -> DataFrame:
    """Split periods where grant ``key`` starts or ends; ``flag_col`` is true while it is active."""
    segments = _intersect_periods(
        periods.withColumn("granted", key), grants, "granted", ["is_covered"]
    )
    return segments.withColumnRenamed("is_covered", flag_col).drop("granted")


def _intersect_periods(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    columns: list[str],
    how: str = "left",
) -> DataFrame:
    """Join periods on ``join_key`` and return their overlaps, with ``columns`` from ``right``."""
    right = right.withColumnsRenamed({"valid_from": "since", "valid_to": "until"})
    joined = join_dimension(
        left, right, join_key, [*columns, "since", "until"], how=how
    )
    # greatest and least skip nulls, so an open bound or an unmatched row does not truncate the period.
    start = F.greatest("valid_from", "since")
    end = F.least("valid_to", "until")
    overlaps = joined.withColumns({"valid_from": start, "valid_to": end})
    return overlaps.where(_IS_NON_EMPTY_PERIOD).drop("since", "until")


def _grant_key(scope: str, holder: Column) -> Column:
    """Build a grant join key for the ID in column ``scope``; ``holder`` is null for unknown members."""
    fields = (
        F.lit(scope).alias("scope"),
        F.col(scope).alias("object"),
        holder.alias("holder"),
    )
    return F.struct(*fields).alias("granted")


def _grant_periods(
    history: DataFrame, scope: str, alias_cols: tuple[str, str]
) -> DataFrame:
    aliases = F.array_compact(F.array(*map(F.lower, alias_cols)))
    group_holders = F.concat(aliases, F.array(F.lit(None).cast("string")))
    holders = F.when(
        F.col("principal_type").isin(*GROUP_PRINCIPAL_TYPES), group_holders
    ).otherwise(aliases)
    exploded = history.dropna(subset=[scope]).withColumn("holder", F.explode(holders))
    return exploded.select(_grant_key(scope, F.col("holder")), "valid_from", "valid_to")


def principal_access_review(
    roles: DataFrame, shares: DataFrame, items: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return one row per principal with a current grant: type, access counts and last activity time.

    Grants linked by an alias, directly or transitively, resolve to one principal, keyed by its
    minimum alias. Grants without an alias are excluded. Accessible items are counted from
    per-workspace totals, which avoids joining principals to every item in their workspaces.
    """
    enriched_shares = join_dimension(
        shares, items, "item_id", {"home": "workspace_id", "is_listed": "true"}
    )
    role_grants = roles.select(
        *_alias_edge(ROLE_ALIASES), "principal_type", "workspace_id", "role"
    )
    share_grants = enriched_shares.select(
        *_alias_edge(SHARE_ALIASES),
        "principal_type",
        "user_type",
        "item_id",
        "is_listed",
        F.col("home").alias("workspace_id"),
    )
    grants = union_by_name(role_grants.withColumn("is_role", F.lit(True)), share_grants)
    grants = materialize(grants.where("source IS NOT NULL"))
    aliases = materialize(_resolve_aliases(grants))

    last_activity = activity.groupBy(F.lower("user_id").alias("node")).agg(
        F.max("creation_time").alias("last_active")
    )
    principals = (
        join_dimension(aliases, last_activity, "node", ["last_active"])
        .groupBy("component")
        .agg(
            F.min("node").alias("principal_key"),
            F.bool_or(F.col("node").contains(GUEST_MARKER)).alias("has_guest_alias"),
            F.max("last_active").alias("last_active"),
        )
    )
    resolved_grants = join_dimension(
        grants, aliases, "source", ["component"], dimension_key="node"
    )
    return principals.join(
        _count_accessible_items(resolved_grants, items), "component"
    ).select(
        "principal_key",
        "is_group",
        (F.col("has_guest_alias") | F.col("has_guest_share")).alias("is_guest"),
        "workspaces",
        "admin_workspaces",
        "shared_items",
        "reachable_items",
        "last_active",
    )


def _alias_edge(columns: tuple[str, str]) -> tuple[Column, Column]:
    """Return a graph edge between a grant's two aliases, or a self-loop if it has only one."""
    aliases = [F.lower(empty_to_null(column)) for column in columns]
    return F.least(*aliases).alias("source"), F.greatest(*aliases).alias("target")


def _resolve_aliases(grants: DataFrame) -> DataFrame:
    nodes = grants.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    labelled = join_dimension(
        nodes, connected_components(grants), "node", ["component"]
    )
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _count_accessible_items(grants: DataFrame, items: DataFrame) -> DataFrame:
    """Count the workspaces and items each principal can access.

    A role covers every item in its workspace, so shares only add items from other workspaces.
    """
    per_object = grants.groupBy(
        "component", "workspace_id", "item_id", "is_listed"
    ).agg(
        F.expr("bool_or(is_role <=> true AND workspace_id IS NOT NULL) AS has_role"),
        F.bool_or(F.col("role").eqNullSafe(ADMIN_ROLE)).alias("is_admin"),
        F.expr("bool_or(principal_type <=> 'Group') AS is_group"),
        F.expr("bool_or(user_type <=> 'Guest') AS has_guest_share"),
    )
    type_flag_aggs = [
        F.bool_or(flag).alias(flag) for flag in ("is_group", "has_guest_share")
    ]
    per_workspace = per_object.groupBy("component", "workspace_id").agg(
        *type_flag_aggs,
        F.bool_or("has_role").alias("has_role"),
        F.bool_or("is_admin").alias("is_admin"),
        F.count("item_id").alias("shared"),
        F.count("is_listed").alias("shared_and_listed"),
    )
    item_counts = items.groupBy("workspace_id").count()
    return (
        join_dimension(
            per_workspace, item_counts, "workspace_id", {"held_items": "count"}
        )
        .groupBy("component")
        .agg(
            *type_flag_aggs,
            F.count_if("has_role").alias("workspaces"),
            F.expr("count_if(has_role AND is_admin) AS admin_workspaces"),
            F.sum("shared").alias("shared_items"),
            F.expr(
                "sum(IF(has_role, coalesce(held_items, 0), shared_and_listed)) AS reachable_items"
            ),
        )
    )
