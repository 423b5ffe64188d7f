"""Silver tables: bronze rows deduplicated, flagged and enriched with dimension attributes.

Enrichment never drops or duplicates a row. Unmatched join keys produce null attributes.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.functions.text import is_trial_sku, mentions_failure
from govlake.functions.times import seconds_between, utc_date
from govlake.layers.bronze_history import (
    CAPACITIES,
    DATASOURCES,
    GATEWAYS,
    ITEM_USERS,
    ITEMS,
    WORKSPACE_ROLES,
    WORKSPACES,
)
from govlake.operators.dedupe import first_per_key
from govlake.operators.history import current
from govlake.operators.joins import join_dimension
from govlake.operators.ordered import with_previous_value
from govlake.operators.salting import ROWS_PER_SALT, Salting
from govlake.storage.scratch import materialize

# This many audit events take about 200 MB including JSON, which a task can sort without spilling.
EVENTS_PER_TASK = 200_000

_VERSION_COLUMNS = (
    "ingestion_ts",
    "ingestion_date",
    "valid_from",
    "valid_to",
    "is_current",
)
_DATASET_NAMES = {"dataset_name": "item_name", "workspace_name": "workspace_name"}
_METRIC_ORDER = (
    "ingestion_date",
    "billing_type",
    "sum_cu",
    "workspace_id",
    "artifact_kind",
    "sum_duration_s",
    "count_operations",
)


def capacities(bronze: DataFrame) -> DataFrame:
    """Return at most one version per capacity and day, with trial SKUs flagged."""
    versions = CAPACITIES.one_per_day(bronze).withColumnRenamed(
        "display_name", "capacity_name"
    )
    return _move_version_columns_last(
        versions.withColumn("is_trial_sku", is_trial_sku("sku"))
    )


def workspaces(bronze: DataFrame, capacity_versions: DataFrame) -> DataFrame:
    """Enrich workspace versions with capacity attributes as of ``valid_from``."""
    versions = WORKSPACES.one_per_day(bronze)
    dim_cols = ["capacity_name", "is_trial_sku"]
    return _move_version_columns_last(
        join_dimension(
            versions, capacity_versions, "capacity_id", dim_cols, as_of="valid_from"
        )
    )


def items(bronze: DataFrame, workspace_versions: DataFrame) -> DataFrame:
    """Enrich item versions with workspace attributes as of ``valid_from``.

    Capacity attributes are included if present in the workspace versions.
    """
    versions = ITEMS.one_per_day(bronze)
    candidate_cols = ("workspace_name", "capacity_name", "is_trial_sku")
    dim_cols = [name for name in candidate_cols if name in workspace_versions.columns]
    return _move_version_columns_last(
        join_dimension(
            versions, workspace_versions, "workspace_id", dim_cols, as_of="valid_from"
        )
    )


def gateways(bronze: DataFrame) -> DataFrame:
    """Return at most one version per gateway and day."""
    return GATEWAYS.one_per_day(bronze)


def datasources(bronze: DataFrame, item_versions: DataFrame) -> DataFrame:
    """Enrich data source versions with current dataset and workspace names."""
    return _move_version_columns_last(
        _with_dataset_names(DATASOURCES.one_per_day(bronze), item_versions)
    )


def workspace_roles(bronze: DataFrame, workspace_versions: DataFrame) -> DataFrame:
    """Enrich role versions with the current workspace name."""
    versions = WORKSPACE_ROLES.one_per_day(bronze)
    return _move_version_columns_last(
        _with_workspace_name(versions, workspace_versions)
    )


def item_users(bronze: DataFrame, item_versions: DataFrame) -> DataFrame:
    """Enrich share versions with current item and workspace names."""
    return _move_version_columns_last(
        with_item_names(ITEM_USERS.one_per_day(bronze), item_versions)
    )


def distinct_events(bronze: DataFrame) -> DataFrame:
    """Deduplicate audit events, keeping the earliest ingested record, and flag failures."""
    events = first_per_key(bronze, ["event_id"], ["ingestion_ts"])
    return events.withColumn("is_failure", mentions_failure("result_status"))


def activity_events(bronze: DataFrame, item_versions: DataFrame) -> DataFrame:
    """Deduplicate audit events and add the target item's current type and workspace name.

    Full rows, including JSON, are shuffled and sorted once by item. That single shuffle serves the
    join, co-locates duplicates of an event, and clusters similar rows.
    """
    dim_cols = ["item_type", "workspace_name"]
    parallelism = bronze.sparkSession.sparkContext.defaultParallelism
    salting = Salting.measure(bronze, "object_id", spread_by=["event_id"])
    num_partitions = max(parallelism, math.ceil(salting.row_count / EVENTS_PER_TASK))

    def deduplicate_events(rows: DataFrame, partition_keys: list[str]) -> DataFrame:
        repartitioned = rows.repartition(num_partitions, *partition_keys)
        return first_per_key(
            repartitioned, [*partition_keys, "event_id"], ["ingestion_ts"]
        )

    events = join_dimension(
        _deduplicate_irregular_events(bronze),
        current(item_versions),
        "object_id",
        dim_cols,
        dimension_key="item_id",
        salting=salting,
        on_the_way=deduplicate_events,
    )
    return events.select(
        *bronze.columns,
        *dim_cols,
        mentions_failure("result_status").alias("is_failure"),
    )


def _deduplicate_irregular_events(bronze: DataFrame) -> DataFrame:
    """Keep the earliest ingested record of events that a shuffle by item cannot deduplicate.

    Their duplicates either reference different items or are too numerous for one task. Detection
    uses only hashes; an event with a colliding hash is still deduplicated by its own id.
    """
    event_hash = F.xxhash64("event_id")
    item_hash = F.xxhash64("object_id")
    is_irregular = (F.min(item_hash) != F.max(item_hash)) | (
        F.count("*") > ROWS_PER_SALT
    )
    flagged = bronze.groupBy(event_hash.alias("_event")).agg(
        is_irregular.alias("_is_irregular")
    )
    irregular = materialize(flagged.where("_is_irregular").select("_event"))
    if irregular.isEmpty():
        return bronze
    join_cond = event_hash == F.col("_event")
    order = ["ingestion_ts", "object_id"]
    deduped = first_per_key(
        bronze.join(irregular, join_cond, "left_semi"), ["event_id"], order
    )
    return bronze.join(irregular, join_cond, "left_anti").unionByName(deduped)


def timed_refreshes(refreshes: DataFrame) -> DataFrame:
    """Add a duration and a failure flag to each refresh."""
    return refreshes.withColumns(
        {
            "duration_seconds": seconds_between("start_time", "end_time"),
            "is_failure": mentions_failure("status"),
        }
    )


def refresh_history(bronze: DataFrame, item_versions: DataFrame) -> DataFrame:
    """Enrich refreshes with duration, a failure flag and current dataset and workspace names."""
    return timed_refreshes(_with_dataset_names(bronze, item_versions))


def refresh_names_at_load(bronze: DataFrame, item_versions: DataFrame) -> DataFrame:
    """Return each refresh's names as of its ingestion date, alongside the current dataset name.

    A backfill enriches old refreshes with current names; this shows where that differs from what
    daily runs would have stored.
    """
    historical = join_dimension(
        bronze.select("refresh_id", "dataset_id", "ingestion_date"),
        item_versions,
        "dataset_id",
        _DATASET_NAMES,
        dimension_key="item_id",
        as_of="ingestion_date",
    )
    dim_cols = {"current_name": "item_name"}
    joined = join_dimension(
        historical,
        current(item_versions),
        "dataset_id",
        dim_cols,
        dimension_key="item_id",
    )
    return joined.selectExpr("*", "NOT (dataset_name <=> current_name) AS name_differs")


def deduplicate_jobs(jobs: DataFrame) -> DataFrame:
    """Keep the earliest ingested record of each job run, breaking ties by latest end time."""
    tiebreakers = [
        name for name in jobs.columns if name not in ("job_id", "ingestion_ts")
    ]
    order = ["ingestion_ts", F.desc_nulls_last("end_time"), *tiebreakers]
    return first_per_key(jobs, ["job_id"], order)


def job_history(bronze: DataFrame, workspace_versions: DataFrame) -> DataFrame:
    """Deduplicate job runs and add the current workspace name."""
    salting = Salting.measure(bronze, "workspace_id", spread_by=["job_id"])
    return _with_workspace_name(deduplicate_jobs(bronze), workspace_versions, salting)


def metric_deltas(bronze: DataFrame, has_hot_item: bool | None = None) -> DataFrame:
    """Add ``delta_cu``, the change from the item's previous row.

    The totals are rolling, so the delta indicates a trend rather than a daily cost.
    """
    lagged = with_previous_value(
        bronze,
        "previous",
        F.struct("sum_cu"),
        keys=["item_id"],
        order=_metric_sort_columns(bronze),
        has_hot_key=has_hot_item,
    )
    return lagged.withColumn("delta_cu", F.expr("sum_cu - previous.sum_cu")).drop(
        "previous"
    )


def item_metrics(bronze: DataFrame, item_versions: DataFrame) -> DataFrame:
    """Enrich rolling item totals with deltas and current item and workspace names."""
    # Metric rows have no id, so only the partition id can distinguish exact duplicates.
    salting = Salting.measure(
        bronze, "item_id", spread_by=[*_METRIC_ORDER, F.spark_partition_id()]
    )
    return with_item_names(
        metric_deltas(bronze, salting.salts is not None), item_versions, salting
    )


def last_metrics(bronze: DataFrame) -> DataFrame:
    """Return each item's latest row, which is the baseline for its next delta."""
    return first_per_key(
        bronze, ["item_id"], [F.desc(name) for name in _metric_sort_columns(bronze)]
    )


def daily_utilization(buckets: DataFrame) -> DataFrame:
    """Aggregate additive capacity usage and throttling peaks per SKU and UTC day.

    Base capacity units come from the day's earliest bucket.
    """
    return buckets.groupBy("sku", utc_date("window_start_time").alias("date_id")).agg(
        F.expr("count(*) AS buckets_captured"),
        F.expr("sum(cus) AS sum_cu"),
        F.expr("avg(cus) AS avg_cu"),
        F.expr("max(cus) AS max_cu"),
        F.expr("avg(interactive) AS avg_interactive"),
        F.expr("avg(background) AS avg_background"),
        F.expr("max(interactive_delay_pct) AS max_interactive_delay_pct"),
        F.expr("max(interactive_rejection_pct) AS max_interactive_rejection_pct"),
        F.expr("max(background_rejection_pct) AS max_background_rejection_pct"),
        F.expr("min_by(base_capacity_units, window_start_time) AS base_capacity_units"),
    )


def with_item_names(
    rows: DataFrame, item_versions: DataFrame, salting: Salting | None = None
) -> DataFrame:
    """Add the current ``item_name`` and ``workspace_name`` of each row's item."""
    dim_cols = ["item_name", "workspace_name"]
    return join_dimension(
        rows, current(item_versions), "item_id", dim_cols, salting=salting
    )


def _with_dataset_names(rows: DataFrame, item_versions: DataFrame) -> DataFrame:
    return join_dimension(
        rows,
        current(item_versions),
        "dataset_id",
        _DATASET_NAMES,
        dimension_key="item_id",
    )


def _with_workspace_name(
    rows: DataFrame, workspace_versions: DataFrame, salting: Salting | None = None
) -> DataFrame:
    current_workspaces = current(workspace_versions)
    return join_dimension(
        rows, current_workspaces, "workspace_id", ["workspace_name"], salting=salting
    )


def _metric_sort_columns(metrics: DataFrame) -> list[str]:
    """Return all non-key columns so an item's multiple rows per day sort deterministically."""
    tiebreakers = [
        name for name in metrics.columns if name not in ("item_id", *_METRIC_ORDER)
    ]
    return [*_METRIC_ORDER, *tiebreakers]


def _move_version_columns_last(versions: DataFrame) -> DataFrame:
    attributes = [name for name in versions.columns if name not in _VERSION_COLUMNS]
    return versions.selectExpr(*attributes, *_VERSION_COLUMNS)
