"""Run the incremental loads step by step on a feed folder, in scratch space."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake.functions.times import utc_date
from govlake.plans import maintenance
from govlake.plans.lakehouse import Lakehouse
from govlake.queries.defaults import DRILL_CUTOFF, NEW_COLUMN_DATE
from govlake.sources.feeds import FeedFolder
from govlake.sources.fetches import Fetches, fetched_at
from govlake.storage.scratch import scratch_folder
from govlake.storage.tables import Change, StoredTable, ValidationError


def restart_after_stop(
    spark: SparkSession, feeds: str, cutoff: datetime = DRILL_CUTOFF
) -> DataFrame:
    """Interrupt, restart and replay a load, returning the row counts at each stage."""
    lakehouse = Lakehouse(spark, scratch_folder(spark))
    return maintenance.run_recovery_drill(FeedFolder(spark, feeds), lakehouse, cutoff)


def item_history_merge(spark: SparkSession, feeds: str) -> DataFrame:
    """Merge the latest inventory snapshot into the history and return each item's merge action."""
    earlier_df, latest_df = _split_latest_fetch(FeedFolder(spark, feeds)["item_scans"])
    history = StoredTable(spark, scratch_folder(spark))
    maintenance.merge_item_snapshots(history, earlier_df)
    before_df = history.read()
    maintenance.merge_item_snapshots(history, latest_df)
    if maintenance.merge_item_snapshots(history, latest_df):
        raise ValidationError("A snapshot was merged twice")
    return maintenance.classify_merge_actions(before_df, history.read(), "item_id")


def share_history_keep_skipped(spark: SparkSession, feeds: str) -> DataFrame:
    """Build the share history without treating failed lookups as revocations."""
    folder = scratch_folder(spark)
    history = StoredTable(spark, f"{folder}/history")
    skipped = StoredTable(spark, f"{folder}/skipped")
    lookups_df = FeedFolder(spark, feeds)["share_lookups"]
    maintenance.merge_shares_keeping_skipped(history, skipped, lookups_df)
    return history.read().select(
        "item_id",
        "principal_identifier",
        "access_right",
        "ingestion_ts",
        "valid_from",
        "valid_to",
        "is_current",
    )


def job_runs_upsert(spark: SparkSession, feeds: str) -> DataFrame:
    """Load earlier fetches, upsert the latest one and return each job run's final outcome."""
    target = StoredTable(spark, scratch_folder(spark))
    for lookups_df in _split_latest_fetch(FeedFolder(spark, feeds)["job_lookups"]):
        maintenance.upsert_job_runs(target, lookups_df)
    return target.read().drop("first_seen_week")


def activity_schema_evolution(
    spark: SparkSession, feeds: str, since: date = NEW_COLUMN_DATE
) -> DataFrame:
    """Add ``consumption_method`` to an audit log from ``since`` on, without rewriting old files."""
    events_df = Fetches(FeedFolder(spark, feeds)["activity_log"]).first_of_each_day()
    events_df = maintenance.with_extra_field(
        events_df, "consumption_method", "ConsumptionMethod"
    ).select(
        "event_id",
        utc_date("ingestion_ts").alias("ingestion_date"),
        "activity",
        "consumption_method",
    )
    uses_old_schema = F.col("ingestion_date") < since
    target = StoredTable(spark, scratch_folder(spark))
    target.write(Change(events_df.where(uses_old_schema).drop("consumption_method")))
    target.write(Change(events_df.where(~uses_old_schema)))
    return target.read()


def _split_latest_fetch(feed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a feed into its earlier fetches and its latest fetch."""
    latest_micros = feed_df.agg(F.max(F.unix_micros("ingestion_ts"))).first()[0]
    is_latest = fetched_at([] if latest_micros is None else [latest_micros])
    return feed_df.where(~is_latest), feed_df.where(is_latest)
