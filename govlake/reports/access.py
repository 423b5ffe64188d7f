"""Reports on access grants and user activity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.functions.times import utc_date, year_month
from govlake.operators.frames import union_by_name
from govlake.operators.history import change_log
from govlake.operators.joins import join_dimension
from govlake.operators.salting import Salting
from govlake.storage.scratch import materialize

ADMIN_ROLE = "Admin"
UNUSED_AFTER_DAYS = 45
USER_SKETCH_BITS = 13


def effective_access(
    items: DataFrame, roles: DataFrame, shares: DataFrame
) -> DataFrame:
    """Return all grants on each item, from workspace roles and direct shares.

    Roles and shares use different principal identifiers and are not reconciled. Groups are not
    expanded.
    """
    item_workspaces = items.select("item_id", "workspace_id")
    principal_columns = ["principal_display_name", "principal_type"]
    roles = materialize(
        roles.select("workspace_id", "principal_id", *principal_columns, "role")
    )
    role_grants = join_dimension(
        item_workspaces,
        roles.withColumnRenamed("role", "access_level"),
        "workspace_id",
        ["principal_id", *principal_columns, "access_level"],
        salting=Salting.measure(
            item_workspaces, "workspace_id", spread_by=["item_id"], partners=roles
        ),
        how="inner",
    )
    direct_grants = item_workspaces.join(
        shares.withColumnRenamed("access_right", "access_level"), "item_id"
    )
    grants = union_by_name(
        role_grants.withColumn("origin", F.lit("workspace")),
        direct_grants.withColumn("origin", F.lit("direct")),
    )
    return grants.select(
        *item_workspaces.columns,
        "origin",
        "principal_id",
        "principal_identifier",
        *principal_columns,
        "access_level",
    )


def access_change_log(role_versions: DataFrame, share_versions: DataFrame) -> DataFrame:
    """Return grants, access level changes and revocations for workspace roles and direct shares."""
    roles = role_versions.withColumnsRenamed(
        {"workspace_id": "object_id", "principal_id": "principal", "role": "level"}
    )
    shares = share_versions.withColumnsRenamed(
        {
            "item_id": "object_id",
            "principal_identifier": "principal",
            "access_right": "level",
        }
    )
    return union_by_name(
        _grant_changes(roles, "workspace"), _grant_changes(shares, "item")
    )


def _grant_changes(grants: DataFrame, scope: str) -> DataFrame:
    events = change_log(grants, ["object_id", "principal"], ["level"])
    return events.where(
        "change_type != 'changed' OR NOT (old_level <=> new_level)"
    ).selectExpr(
        f"'{scope}' AS scope",
        "object_id",
        "principal",
        "change_date",
        """CASE change_type WHEN 'changed' THEN 'changed'
                            WHEN 'retired' THEN 'revoked'
                            ELSE 'granted' END AS change_type""",
        "IF(change_type = 'returned', NULL, old_level) AS old_level",
        "new_level",
    )


def unused_shares(
    shares: DataFrame,
    activity: DataFrame,
    run_date: date,
    max_idle_days: int = UNUSED_AFTER_DAYS,
) -> DataFrame:
    """Return direct user shares that were never used or are idle for over ``max_idle_days``."""
    user_shares = shares.where(
        "principal_type = 'User' AND principal_identifier IS NOT NULL"
    ).select("item_id", "principal_identifier", "access_right", "user_type")
    last_access = activity.groupBy("item_id", F.lower("user_id").alias("holder")).agg(
        F.max("creation_time").alias("last_used")
    )
    return (
        user_shares.withColumn("holder", F.lower("principal_identifier"))
        .join(last_access, ["item_id", "holder"], "left")
        .drop("holder")
        .withColumn("days_unused", F.datediff(F.lit(run_date), utc_date("last_used")))
        .where(F.isnull("last_used") | (F.col("days_unused") > max_idle_days))
    )


def ownerless_workspaces(
    workspaces: DataFrame,
    items: DataFrame,
    roles: DataFrame,
    activity: DataFrame,
    run_date: date,
    max_idle_days: int = UNUSED_AFTER_DAYS,
) -> DataFrame:
    """Return non-empty workspaces with no admin active in the last ``max_idle_days`` days.

    Any activity in the tenant counts. ``finding`` distinguishes workspaces with no admin and
    those with only group or application admins, whose activity cannot be traced.
    """
    users = activity.groupBy(F.lower("user_id").alias("person")).agg(
        F.max("creation_time").alias("last_active")
    )
    admins = roles.where(F.col("role") == ADMIN_ROLE).select(
        "workspace_id", F.lower("user_principal_name").alias("person")
    )
    admins_and_items = union_by_name(
        join_dimension(admins, users, "person", ["last_active"]).withColumn(
            "is_admin", F.lit(True)
        ),
        items.select("workspace_id", "item_id"),
    )
    workspace_stats = admins_and_items.groupBy("workspace_id").agg(
        F.count("item_id").alias("total_items"),
        F.count("is_admin").alias("admins"),
        F.count("person").alias("named_admins"),
        F.datediff(F.lit(run_date), utc_date(F.max("last_active"))).alias(
            "days_unattended"
        ),
    )
    return (
        workspaces.select("workspace_id", "workspace_name")
        .join(workspace_stats.where("total_items > 0"), "workspace_id")
        .where(F.isnull("days_unattended") | (F.col("days_unattended") > max_idle_days))
        .selectExpr(
            "*",
            """CASE WHEN admins = 0 THEN 'no admin'
                    WHEN named_admins = 0 THEN 'no named admin'
                    ELSE 'no active admin' END AS finding""",
        )
    )


def approx_active_users(
    activity: DataFrame, sketch_bits: int = USER_SKETCH_BITS
) -> DataFrame:
    """Return monthly event and approximate distinct user counts per workspace, with tenant totals.

    HyperLogLog sketches are nearly exact for small groups, with about 1.2% error for large ones at
    the default size. User IDs are hashed first because the sketch ignores empty strings.
    """
    events = activity.where("date_id IS NOT NULL").selectExpr(
        "trunc(date_id, 'month') AS month",
        "workspace_id",
        "IF(user_id IS NULL, NULL, xxhash64(user_id)) AS user_hash",
    )
    sketches = events.groupBy("month", "workspace_id").agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("user_hash", sketch_bits).alias("users"),
    )
    groups = sketches.groupingSets(
        [["month", "workspace_id"], ["month"]], "month", "workspace_id"
    )
    counts = groups.agg(
        (F.grouping("workspace_id") == 1).alias("is_total"),
        F.sum("events").alias("event_count"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
    )
    return counts.select(
        year_month("month").alias("year_month"),
        "is_total",
        "workspace_id",
        "event_count",
        "approx_users",
    )
