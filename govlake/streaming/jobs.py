"""Structured Streaming job definitions."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.functions.text import mentions_failure
from govlake.functions.times import utc_date, utc_hour
from govlake.layers import bronze_logs, silver
from govlake.operators.frames import union_by_name
from govlake.operators.trailing import trailing_counts
from govlake.plans.maintenance import merge_item_snapshots, upsert_job_runs
from govlake.reports.failures import LOOKBACK_SECONDS
from govlake.streaming.base import DailyRollup, FeedStream, JournaledStream


class ActivityCounts(DailyRollup):
    """Count distinct audit events and failures per hour and activity."""

    group = "hour_start"

    def source(self, read_feed: Callable[[str], DataFrame]) -> DataFrame:
        events = bronze_logs.parse_events(read_feed("activity_log"))
        return events.where("creation_time IS NOT NULL").select(
            utc_date("creation_time").alias("date_id"),
            utc_hour("creation_time").alias("hour_start"),
            "activity",
            "event_id",
            mentions_failure("result_status").alias("failed"),
        )

    def summarize(self, df: DataFrame) -> DataFrame:
        group_cols = ["date_id", "hour_start", "activity"]
        events = df.groupBy(*group_cols, "event_id").agg(
            F.bool_or("failed").alias("failed")
        )
        return events.groupBy(*group_cols).agg(
            F.count("*").alias("event_count"),
            F.count_if("failed").alias("failed_count"),
        )

    def result(self) -> DataFrame:
        return super().result().drop("date_id")


class DailyUtilization(DailyRollup):
    """Incrementally update silver-layer daily utilization as telemetry arrives."""

    group = "sku"

    def source(self, read_feed: Callable[[str], DataFrame]) -> DataFrame:
        return read_feed("cu_buckets").select(
            utc_date("window_start_time").alias("date_id"),
            *bronze_logs.BUCKET_KEY,
            "ingestion_ts",
            "cus",
            "interactive",
            "background",
            "base_capacity_units",
            "interactive_delay_pct",
            "interactive_rejection_pct",
            "background_rejection_pct",
        )

    def summarize(self, df: DataFrame) -> DataFrame:
        return silver.daily_utilization(bronze_logs.cu_buckets(df))


class FailureAlerts(DailyRollup):
    """Emit one alert per failed refresh, with its dataset's event count for the prior 24 hours.

    Unlike the refresh history, this also catches refreshes an earlier poll reported as running.
    """

    group = "item_id"
    lookback_days = 1

    def source(self, read_feed: Callable[[str], DataFrame]) -> DataFrame:
        refreshes = bronze_logs.parse_refresh_polls(read_feed("refresh_polls"))
        events = bronze_logs.parse_events(read_feed("activity_log"))
        combined = union_by_name(
            refreshes.where(mentions_failure("status")).selectExpr(
                "dataset_id AS item_id", "start_time AS time", "refresh_id"
            ),
            events.selectExpr(
                "object_id AS item_id", "creation_time AS time", "event_id"
            ),
        )
        return combined.dropna(subset=["item_id", "time"]).withColumn(
            "date_id", utc_date("time")
        )

    def summarize(self, df: DataFrame) -> DataFrame:
        failures = df.where("refresh_id IS NOT NULL").select(
            "item_id", "refresh_id", "time"
        )
        events = df.where("event_id IS NOT NULL")
        alerts = trailing_counts(
            failures.distinct(), events, "item_id", LOOKBACK_SECONDS
        )
        return alerts.withColumn("date_id", utc_date("time"))

    def result(self) -> DataFrame:
        alerts = super().result().drop("date_id")
        return alerts.withColumnsRenamed(
            {"item_id": "dataset_id", "time": "start_time"}
        )


class ItemHistory(JournaledStream):
    """Maintain the version history of items.

    If a snapshot arrives late or in parts, it is merged again from the journal along with all later
    snapshots. Until a snapshot is complete, items in its missing parts appear retired.
    """

    def source(self, read_feed: Callable[[str], DataFrame]) -> DataFrame:
        return read_feed("item_scans").withColumn("date_id", utc_date("ingestion_ts"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        scans = self.journal.read(self.record(batch, batch_id))
        merge_item_snapshots(self.table, scans.drop("date_id", "day"))


class JobRuns(FeedStream):
    """Upsert job runs, keeping the latest outcome reported by any lookup."""

    def source(self, read_feed: Callable[[str], DataFrame]) -> DataFrame:
        return read_feed("job_lookups")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        upsert_job_runs(self.table, batch)

    def result(self) -> DataFrame:
        return super().result().drop("first_seen_week")


STREAMS: dict[str, type[FeedStream]] = {
    "activity_counts": ActivityCounts,
    "daily_utilization": DailyUtilization,
    "failure_alerts": FailureAlerts,
    "item_history": ItemHistory,
    "job_runs": JobRuns,
}
