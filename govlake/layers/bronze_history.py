"""Bronze SCD Type 2 history tables for inventory, lineage and access.

Each function takes a feed's fetches, each a full snapshot, and optionally the previously stored
``current`` versions. It returns those versions, closed where necessary, plus any new versions.
Without ``current``, the result is the full history.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.functions.json_text import canonical_object
from govlake.functions.text import first_non_empty
from govlake.operators.dedupe import first_per_key
from govlake.operators.history import Versioning, merge_adjacent_intervals
from govlake.operators.joins import join_dimension
from govlake.sources.fetches import Fetches
from govlake.sources.responses import call_failed, call_unusable, records

CAPACITIES = Versioning(
    keys=("capacity_id",), tracked=("display_name", "sku", "region", "state")
)
WORKSPACES = Versioning(
    keys=("workspace_id",), tracked=("workspace_name", "capacity_id", "state")
)
ITEMS = Versioning(keys=("item_id",), tracked=("item_name", "workspace_id", "state"))
GATEWAYS = Versioning(
    keys=("gateway_id",),
    tracked=("display_name", "type", "gateway_status", "gateway_annotation"),
)
DATASOURCES = Versioning(
    keys=("dataset_id", "datasource_id"),
    tracked=("datasource_type", "gateway_id", "connection_details_json"),
)
WORKSPACE_ROLES = Versioning(
    keys=("workspace_id", "principal_id"),
    tracked=("principal_display_name", "role"),
)
ITEM_USERS = Versioning(
    keys=("item_id", "principal_identifier"), tracked=("access_right",)
)

# Maps each shareable item type to the access right field in its share records.
ACCESS_RIGHT_FIELDS = {
    "SemanticModel": "datasetUserAccessRight",
    "Report": "reportUserAccessRight",
    "Dataflow": "dataflowUserAccessRight",
}


def capacities(scans: Fetches, current: DataFrame | None = None) -> DataFrame:
    """Build the history of capacity name, SKU, region and state changes."""
    columns = ["display_name", "sku", "region", "state"]
    return _build_scan_history(CAPACITIES, scans, scans.rows, columns, current)


def workspaces(scans: Fetches, current: DataFrame | None = None) -> DataFrame:
    """Build the history of workspace name, capacity and state changes."""
    columns = ["workspace_name", "workspace_type", "capacity_id", "state"]
    return _build_scan_history(WORKSPACES, scans, scans.rows, columns, current)


def items(scans: Fetches, current: DataFrame | None = None) -> DataFrame:
    """Build item name, workspace and state history. Some item types only set ``display_name``."""
    items_df = scans.rows.withColumn(
        "item_name", first_non_empty("item_name", "display_name")
    )
    columns = ["workspace_id", "item_name", "item_type", "state", "description"]
    return _build_scan_history(ITEMS, scans, items_df, columns, current)


def gateways(pages: Fetches, current: DataFrame | None = None) -> DataFrame:
    """Build the history of gateway status and settings. Key material is never parsed.

    A single API call lists all gateways, so an unusable response is not treated as a snapshot.
    """
    snapshots = Fetches(pages.rows.where(~call_unusable()))
    schema = "id string, name string, type string, gatewayStatus string, gatewayAnnotation string"
    gateways_df = records(snapshots.spans(snapshots.rows), schema).selectExpr(
        "record.id AS gateway_id",
        "record.name AS display_name",
        "record.type AS type",
        "record.gatewayStatus AS gateway_status",
        "record.gatewayAnnotation AS gateway_annotation",
        *_SPAN_COLUMNS,
    )
    return _build_versions(
        GATEWAYS,
        _deduplicate_records(GATEWAYS, gateways_df),
        _current_versions_to_spans(current, snapshots),
    )


def datasources(
    lookups: Fetches, current: DataFrame | None = None, keep_skipped: bool = False
) -> DataFrame:
    """Build the history of each dataset's data sources and their gateways."""
    return _build_lookup_history(
        DATASOURCES, _parse_datasources, lookups, current, keep_skipped
    )


def workspace_roles(
    lookups: Fetches, current: DataFrame | None = None, keep_skipped: bool = False
) -> DataFrame:
    """Build the history of workspace role assignments."""
    return _build_lookup_history(
        WORKSPACE_ROLES, _parse_workspace_roles, lookups, current, keep_skipped
    )


def item_users(
    lookups: Fetches, current: DataFrame | None = None, keep_skipped: bool = False
) -> DataFrame:
    """Build the history of direct item shares and their access rights."""
    return _build_lookup_history(
        ITEM_USERS, _parse_item_users, lookups, current, keep_skipped
    )


_SPAN_COLUMNS = ("position", "ingestion_ts", "until")


def _parse_datasources(calls: DataFrame) -> DataFrame:
    schema = """
        datasourceId string, datasourceType string, gatewayId string, connectionDetails string"""
    sources = records(calls, schema).selectExpr(
        "dataset_id",
        "record.datasourceId AS datasource_id",
        "record.datasourceType AS datasource_type",
        "record.gatewayId AS gateway_id",
        "record.connectionDetails AS connection_details_json",
        *_SPAN_COLUMNS,
    )
    return sources.withColumn(
        "connection_details_json", canonical_object("connection_details_json")
    )


def _parse_workspace_roles(calls: DataFrame) -> DataFrame:
    schema = """
        role string,
        principal struct<id string, displayName string, type string,
                         userDetails struct<userPrincipalName string>,
                         groupDetails struct<groupType string>>"""
    return records(calls, schema).selectExpr(
        "workspace_id",
        "record.principal.id AS principal_id",
        "record.principal.displayName AS principal_display_name",
        "record.principal.type AS principal_type",
        "record.principal.userDetails.userPrincipalName AS user_principal_name",
        "record.principal.groupDetails.groupType AS group_type",
        "record.role AS role",
        *_SPAN_COLUMNS,
    )


def _parse_item_users(calls: DataFrame) -> DataFrame:
    access_right_ddl = ", ".join(
        f"{field} string" for field in ACCESS_RIGHT_FIELDS.values()
    )
    schema = f"""
        identifier string, displayName string, principalType string, emailAddress string,
        graphId string, userType string, {access_right_ddl}"""
    when_clauses = " ".join(
        f"WHEN '{item_type}' THEN record.{field}"
        for item_type, field in ACCESS_RIGHT_FIELDS.items()
    )
    return records(calls, schema).selectExpr(
        "item_id",
        "record.identifier AS principal_identifier",
        "record.displayName AS principal_display_name",
        "record.principalType AS principal_type",
        "record.emailAddress AS email_address",
        "record.graphId AS graph_id",
        f"CASE item_type {when_clauses} END AS access_right",
        "record.userType AS user_type",
        *_SPAN_COLUMNS,
    )


def _build_scan_history(
    versioning: Versioning,
    scans: Fetches,
    df: DataFrame,
    columns: Sequence[str],
    current: DataFrame | None,
) -> DataFrame:
    """Build history from a paginated listing. For duplicate keys, keep the row that sorts first."""
    (key,) = versioning.keys
    entries = df.where(f"{key} IS NOT NULL").selectExpr(key, *columns, "ingestion_ts")
    return _build_versions(
        versioning,
        scans.spans(entries, one_per=[key]),
        _current_versions_to_spans(current, scans),
    )


def _build_lookup_history(
    versioning: Versioning,
    parse: Callable[[DataFrame], DataFrame],
    lookups: Fetches,
    current: DataFrame | None,
    keep_skipped: bool,
) -> DataFrame:
    """Build history for child records fetched with one API call per parent.

    A failed call returns no records, so the versions under its parent are closed. With
    ``keep_skipped``, the previous response is carried forward instead.
    """
    parent_key = versioning.keys[0]
    # Most responses are unchanged between fetches. Merge them into spans to parse them only once.
    calls = lookups.spans(lookups.rows)
    stored_spans = _current_versions_to_spans(current, lookups)
    if keep_skipped:
        response_cols = [
            name
            for name in lookups.rows.columns
            if name not in (parent_key, "ingestion_ts")
        ]
        calls = merge_adjacent_intervals(
            calls, [parent_key], response_cols, repeats_previous=call_failed()
        )
        if stored_spans is not None:
            stored_spans = _extend_spans_over_failures(
                stored_spans, calls, parent_key, lookups
            )
    return _build_versions(
        versioning, _deduplicate_records(versioning, parse(calls)), stored_spans
    )


def _deduplicate_records(versioning: Versioning, df: DataFrame) -> DataFrame:
    """Keep the first record for each key within a response.

    A key appears in one response per fetch, so there are no hot keys. Versioning reuses the shuffle.
    """
    partitioned = df.repartition(*versioning.keys)
    return first_per_key(
        partitioned, [*versioning.keys, "ingestion_ts"], ["position"]
    ).drop("position")


def _current_versions_to_spans(
    current: DataFrame | None, fetches: Fetches
) -> DataFrame | None:
    """Convert the stored current versions to spans that are valid until the first new fetch."""
    return (
        None if current is None else current.withColumn("until", fetches.first_time())
    )


def _extend_spans_over_failures(
    stored_spans: DataFrame, calls: DataFrame, parent_key: str, lookups: Fetches
) -> DataFrame:
    """Extend stored spans across their parent's failed calls at the start of the new fetches."""
    failures = calls.where(
        call_failed() & (F.col("ingestion_ts") == lookups.first_time())
    )
    flagged = join_dimension(
        stored_spans,
        failures,
        parent_key,
        {"_failed": "true", "_failed_until": "until"},
    )
    return flagged.withColumn("until", F.expr("IF(_failed, _failed_until, until)"))


def _build_versions(
    versioning: Versioning, spans: DataFrame, stored_spans: DataFrame | None
) -> DataFrame:
    if stored_spans is not None:
        spans = spans.unionByName(stored_spans.select(*spans.columns))
    return versioning.versions(spans)
