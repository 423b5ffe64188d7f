"""Data quality checks on the collector's raw feeds and the tables loaded from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from govlake.measures.relationships import RELATIONSHIPS
from govlake.operators.frames import union_by_name
from govlake.plans.catalog import BRONZE
from govlake.plans.lakehouse import Tables, open_tables
from govlake.plans.loads.from_feeds import History
from govlake.queries.defaults import RUN_DATE
from govlake.reports import load_checks


def history_load_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count versions, current rows and retired keys in each of the seven history tables."""
    tables = open_tables(spark, folder)
    return union_by_name(
        *(
            load_checks.history_summary(
                tables[table.name], table.versioning.keys, table.name
            )
            for table in BRONZE
            if isinstance(table, History)
        )
    )


def relationship_check(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Check referential integrity by counting unmatched rows for each star schema relationship."""
    table_names = {
        table for rel in RELATIONSHIPS for table in (rel.table, rel.dimension)
    }
    tables = open_tables(spark, folder, run_date, reused=table_names)
    return union_by_name(
        *(
            load_checks.count_unmatched_keys(
                tables[rel.table], tables[rel.dimension], rel
            )
            for rel in RELATIONSHIPS
        )
    )


def activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count audit rows and new events per ingestion date, activity and outcome."""
    return load_checks.activity_counts(
        open_tables(spark, folder)["bronze_activity_events"]
    )


def previous_day_activity(spark: SparkSession, feeds: str) -> DataFrame:
    """Count late, early and undated events in each audit fetch."""
    return load_checks.previous_day_activity(open_tables(spark, feeds)["activity_log"])


def lookup_targets(spark: SparkSession, feeds: str) -> DataFrame:
    """List every item and workspace lookup that is due, with its latest outcome."""
    tables = open_tables(spark, feeds)
    workspaces_df = tables["current_workspaces"]
    return load_checks.lookup_targets(
        tables["dim_item"], workspaces_df, _lookup_calls(tables)
    )


def lookup_failures(spark: SparkSession, feeds: str) -> DataFrame:
    """Report skipped and unparseable lookups per fetch to find lineage, access and job data gaps."""
    return load_checks.lookup_failures(_lookup_calls(open_tables(spark, feeds)))


def refresh_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored refreshes by status."""
    return load_checks.refresh_status_counts(
        open_tables(spark, folder)["bronze_refresh_history"]
    )


def missed_refreshes(spark: SparkSession, feeds: str) -> DataFrame:
    """Count each dataset's recent refreshes that ran between polls and were never captured."""
    tables = open_tables(spark, feeds)
    return load_checks.refresh_coverage(tables["refresh_polls"], tables["fact_refresh"])


def job_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and mean duration of job runs by item name, type and status."""
    return load_checks.job_run_stats(open_tables(spark, folder)["job_runs"])


def snapshot_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the row count and total rolling usage of each item metrics snapshot."""
    return load_checks.snapshot_totals(
        open_tables(spark, folder)["bronze_item_metrics"]
    )


def bucket_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the telemetry bucket count and total usage per day."""
    return load_checks.bucket_totals(open_tables(spark, folder)["bronze_cu_buckets"])


def _lookup_calls(tables: Tables) -> dict[str, DataFrame]:
    return {lookup: tables[feed] for lookup, feed in load_checks.LOOKUP_FEEDS.items()}
