"""Append-only bronze tables of typed events and telemetry.

The audit log and item metrics are ingested once a day. Refreshes, job runs and capacity buckets
repeat across fetches; the first occurrence is kept, and keys already in ``stored`` are excluded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlake.functions.text import empty_to_null, first_non_empty
from govlake.functions.times import parse_time, seconds_between, utc_date
from govlake.operators.dedupe import (
    first_per_key,
    earliest_rows_per_key,
    exclude_known_keys,
)
from govlake.sources.fetches import Fetches
from govlake.sources.responses import records, repartition_for_parsing
from govlake.storage.scratch import materialize

BUCKET_KEY = ("sku", "window_start_time")


def parse_events(activity_log: DataFrame) -> DataFrame:
    """Parse audit events, coalescing item id and status fields and keeping the raw row as JSON."""
    source_fields = [name for name in activity_log.columns if name != "ingestion_ts"]
    return activity_log.select(
        "event_id",
        parse_time("creation_time").alias("creation_time"),
        "activity",
        "user_id",
        "workspace_id",
        "item_name",
        first_non_empty("object_id", "dataset_id", "report_id").alias("object_id"),
        "refresh_type",
        first_non_empty("result_status", "status").alias("result_status"),
        F.to_json(F.struct(*source_fields)).alias("raw_json"),
        *_ingestion_columns(),
    )


def activity_events(activity_log: Fetches) -> DataFrame:
    """Return audit events from each day's first fetch, including duplicates and late arrivals."""
    return parse_events(activity_log.first_of_each_day())


def report_reads(activity_log: DataFrame) -> DataFrame:
    """Derive dataset-to-report lineage from audit events that reference both."""
    return activity_log.select("dataset_id", "report_id").dropna().distinct()


def parse_metrics(metrics: DataFrame) -> DataFrame:
    """Select rolling 14-day metrics, lowercasing item and workspace ids to match the inventory."""
    return metrics.select(
        F.lower("item_id").alias("item_id"),
        "artifact_kind",
        F.lower("workspace_id").alias("workspace_id"),
        "premium_capacity_id",
        "billing_type",
        "sum_cu",
        F.col("sum_duration").alias("sum_duration_s"),
        "avg_duration_ms",
        "percentile_duration_ms_50",
        "percentile_duration_ms_90",
        "count_operations",
        "count_successful_operations",
        "count_failure_operations",
        "count_cancelled_operations",
        "count_rejected_operations",
        "count_inprogress_operations",
        "count_invalid_operations",
        "count_users",
        "throttling_min",
        *_ingestion_columns(),
    )


def item_metrics(metrics: Fetches) -> DataFrame:
    """Return a daily snapshot of each item's rolling capacity usage."""
    return parse_metrics(metrics.first_of_each_day())


def never_refreshed() -> Column:
    """Check whether the polled dataset has never been refreshed."""
    return F.isnull("last_refresh.request_id")


def parse_refresh_polls(polls: DataFrame) -> DataFrame:
    """Extract the latest refresh from each poll."""
    return polls.where(~never_refreshed()).select(
        "dataset_id",
        F.col("last_refresh.request_id").alias("refresh_id"),
        "last_refresh.refresh_type",
        parse_time("last_refresh.start_time").alias("start_time"),
        parse_time("last_refresh.end_time").alias("end_time"),
        "last_refresh.status",
        empty_to_null("last_refresh.service_exception_json").alias("error_json"),
        F.expr("try_cast(refresh_count AS bigint) AS refresh_count_7d"),
        F.expr("try_cast(refresh_failures AS bigint) AS refresh_failures_7d"),
        F.expr("average_duration AS avg_duration_seconds_7d"),
        *_ingestion_columns(),
    )


def refresh_history(polls: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Each refresh as it was first seen, even if it was still running then."""
    return earliest_rows_per_key(
        parse_refresh_polls(polls), "refresh_id", "ingestion_ts", stored
    )


def last_polls(polls: DataFrame) -> DataFrame:
    """Return the latest poll for each refresh, which has its most up-to-date status."""
    refresh_polls = polls.where(~never_refreshed())
    order = [
        F.desc("ingestion_ts"),
        "last_refresh.status",
        parse_time("last_refresh.start_time"),
    ]
    return first_per_key(
        refresh_polls, ["dataset_id", "last_refresh.request_id"], order
    )


def parse_job_runs(lookups: DataFrame) -> DataFrame:
    """Parse each lookup response into one row per notebook or orchestration run."""
    schema = """
        id string, jobType string, invokeType string, status string, rootActivityId string,
        startTimeUtc string, endTimeUtc string,
        failureReason struct<errorCode string, message string, isRetriable boolean>"""
    timestamp_cols = {
        "start_time": parse_time("record.startTimeUtc"),
        "end_time": parse_time("record.endTimeUtc"),
    }
    calls = repartition_for_parsing(lookups, "item_id", "ingestion_ts")
    runs = (
        records(calls, schema)
        .where("record.id IS NOT NULL")
        .withColumns(timestamp_cols)
    )
    return runs.select(
        F.expr("record.id AS job_id"),
        "item_id",
        "item_name",
        "item_type",
        "workspace_id",
        F.expr("record.jobType AS job_type"),
        F.expr("record.invokeType AS invoke_type"),
        F.expr("record.status AS status"),
        F.expr("record.failureReason.errorCode AS failure_error_code"),
        F.expr("record.failureReason.message AS failure_message"),
        F.expr("record.failureReason.isRetriable AS failure_is_retriable"),
        F.expr("record.rootActivityId AS root_activity_id"),
        "start_time",
        "end_time",
        seconds_between("start_time", "end_time").alias("duration_seconds"),
        F.expr("record.status = 'Failed' AS is_failure"),
        *_ingestion_columns(),
    )


def job_history(lookups: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Return each job run as first ingested, keeping duplicates within that fetch."""
    return earliest_rows_per_key(
        materialize(parse_job_runs(lookups)), "job_id", "ingestion_ts", stored
    )


def cu_buckets(buckets: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Deduplicate each SKU's 30-second buckets, keeping the earliest ingested record."""
    data_cols = [name for name in buckets.columns if name != "ingestion_ts"]
    deduped = first_per_key(buckets, BUCKET_KEY, ["ingestion_ts"])
    if stored is not None:
        # Fetches overlap by only a few days, so data skipping prunes nearly all stored buckets.
        min_start = buckets.agg(F.min("window_start_time")).scalar()
        deduped = exclude_known_keys(
            deduped, stored.where(F.col("window_start_time") >= min_start), BUCKET_KEY
        )
    return deduped.select(*data_cols, *_ingestion_columns())


def _ingestion_columns() -> list[Column | str]:
    return ["ingestion_ts", utc_date("ingestion_ts").alias("ingestion_date")]
