"""Run a streaming job over all files of a feed folder, in scratch space, and return its table."""

from pyspark.sql import DataFrame, SparkSession

from govlake.sources.feeds import FeedFolder
from govlake.storage.scratch import scratch_folder
from govlake.streaming import jobs
from govlake.streaming.base import FeedStream


def stream_activity_counts(spark: SparkSession, feeds: str) -> DataFrame:
    """Count distinct audit events and failures per hour and activity."""
    return _run_stream(jobs.ActivityCounts, spark, feeds)


def stream_daily_utilization(spark: SparkSession, feeds: str) -> DataFrame:
    """Aggregate overlapping and late telemetry into daily utilization and peak delay per SKU."""
    return _run_stream(jobs.DailyUtilization, spark, feeds).select(
        "sku",
        "date_id",
        "buckets_captured",
        "sum_cu",
        "avg_cu",
        "max_cu",
        "max_interactive_delay_pct",
    )


def stream_item_history(spark: SparkSession, feeds: str) -> DataFrame:
    """Merge item snapshots incrementally and return the tracked columns of every version."""
    history = _run_stream(jobs.ItemHistory, spark, feeds)
    return history.select(
        "item_id",
        "item_name",
        "workspace_id",
        "state",
        "ingestion_ts",
        "valid_from",
        "valid_to",
        "is_current",
    )


def stream_failure_alerts(spark: SparkSession, feeds: str) -> DataFrame:
    """Return one alert per failed refresh, with its dataset's activity in the prior 24 hours."""
    return _run_stream(jobs.FailureAlerts, spark, feeds)


def stream_job_runs(spark: SparkSession, feeds: str) -> DataFrame:
    """Upsert job lookups incrementally and return each run with its latest status."""
    return _run_stream(jobs.JobRuns, spark, feeds)


def _run_stream(job: type[FeedStream], spark: SparkSession, feeds: str) -> DataFrame:
    return job(spark, scratch_folder(spark)).catch_up(FeedFolder(spark, feeds))
