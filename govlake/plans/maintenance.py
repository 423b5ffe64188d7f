"""Maintenance loads outside the daily run: upserts, schema evolution and a recovery drill."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.functions.json_text import string_field
from govlake.functions.times import utc_date, week_start
from govlake.layers import bronze_logs
from govlake.operators.frames import union_by_name
from govlake.plans.catalog import TABLES
from govlake.plans.daily import run_daily
from govlake.plans.lakehouse import Lakehouse, Tables
from govlake.plans.policy import Policy
from govlake.sources.feeds import FeedFolder
from govlake.sources.responses import call_failed
from govlake.storage.scratch import materialize
from govlake.storage.tables import Change, StoredTable

# One table of each write mode, and one with a composite key.
DRILL_TABLES = (
    "bronze_activity_events",
    "bronze_refresh_history",
    "bronze_items",
    "bronze_cu_buckets",
)

_RUN_OUTCOME = (
    "item_id",
    "status",
    "start_time",
    "end_time",
    "duration_seconds",
    "is_failure",
)


def merge_item_snapshots(history: StoredTable, scans_df: DataFrame) -> bool:
    """Merge inventory snapshots into the item history table and return whether any row was new."""
    return TABLES["bronze_items"].load(Tables({"item_scans": scans_df}), history)


def classify_merge_actions(
    before_df: DataFrame, after_df: DataFrame, key: str
) -> DataFrame:
    """Classify the merge action for each key that is current before or after a snapshot merge."""
    combined_df = union_by_name(
        before_df.selectExpr(
            key, "true AS old", "IF(is_current, valid_from, NULL) AS current_from"
        ),
        after_df.selectExpr(key, "true AS new", "is_current"),
    )
    key_stats_df = combined_df.groupBy(key).agg(
        F.count("old").alias("old_versions"),
        F.count("new").alias("versions"),
        F.max("current_from").alias("previous_valid_from"),
        F.bool_or("is_current").alias("is_current"),
    )
    return key_stats_df.where(
        "is_current OR previous_valid_from IS NOT NULL"
    ).selectExpr(
        key,
        """CASE WHEN old_versions = 0 THEN 'inserted'
                WHEN previous_valid_from IS NULL THEN 'returned'
                WHEN NOT is_current THEN 'retired'
                WHEN versions > old_versions THEN 'changed'
                ELSE 'unchanged' END AS action""",
        "previous_valid_from",
        "versions",
    )


def merge_shares_keeping_skipped(
    history: StoredTable, skipped: StoredTable, lookups_df: DataFrame
) -> None:
    """Merge lookups into the share history without treating failed lookups as revocations.

    The shares of affected items are unverified, so ``skipped`` records those items per fetch.
    """
    tables = Tables({"share_lookups": lookups_df}, policy=Policy(keep_skipped=True))
    TABLES["bronze_item_users"].load(tables, history)
    failures_df = lookups_df.where(call_failed()).select(
        "ingestion_ts", "item_id", "status_code"
    )
    if skipped.exists():
        failures_df = failures_df.subtract(skipped.read())
    skipped.write(Change(failures_df))


def upsert_job_runs(target: StoredTable, lookups_df: DataFrame) -> None:
    """Upsert the latest state of each job run, so in-progress runs get their final outcome.

    The table is partitioned by the week a run was first seen, and only partitions containing an
    incoming run are rewritten. The upsert is idempotent and handles out-of-order fetches.
    """
    runs_df = bronze_logs.parse_job_runs(lookups_df).selectExpr(
        "job_id",
        *_RUN_OUTCOME,
        "ingestion_ts AS first_seen_ts",
        "ingestion_ts AS last_seen_ts",
    )
    version, affected_weeks = target.version(), []
    if version.number:
        runs_df = materialize(runs_df)
        matched_df = target.read(version).join(runs_df, "job_id", "left_semi")
        affected_weeks = [
            week
            for (week,) in matched_df.select("first_seen_week").distinct().collect()
        ]
        existing_df = target.read(version, version.folders_of(affected_weeks))
        runs_df = runs_df.unionByName(existing_df.drop("first_seen_week"))
    merged_df = _deduplicate_job_runs(runs_df).withColumn(
        "first_seen_week", week_start(utc_date("first_seen_ts"))
    )
    change = Change(
        merged_df,
        partition_by="first_seen_week",
        replaces_partitions=affected_weeks,
        gather_partitions=True,
    )
    target.write(change, version)


def _deduplicate_job_runs(runs_df: DataFrame) -> DataFrame:
    """Keep each run's latest fetch, breaking ties by latest end time, then lowest outcome values."""
    sort_key = f"""struct(
        -unix_micros(last_seen_ts), end_time IS NULL, -unix_micros(end_time),
        struct({", ".join(_RUN_OUTCOME)}) AS outcome)"""
    return (
        runs_df.groupBy("job_id")
        .agg(
            F.min(F.expr(sort_key)).alias("winner"),
            F.min("first_seen_ts").alias("first_seen_ts"),
            F.max("last_seen_ts").alias("last_seen_ts"),
        )
        .select("job_id", "winner.outcome.*", "first_seen_ts", "last_seen_ts")
    )


def with_extra_field(activity_df: DataFrame, column: str, field: str) -> DataFrame:
    """Extract a field from the audit records' ``extra_json`` into a top-level column."""
    return activity_df.withColumn(column, string_field("extra_json", field))


def run_recovery_drill(
    feeds: FeedFolder, lakehouse: Lakehouse, cutoff: datetime
) -> DataFrame:
    """Simulate crash recovery on an empty lakehouse and return the row counts at each stage.

    Fetches before ``cutoff`` are loaded first. The next load is interrupted with two tables
    committed, a third staged but not committed and a fourth untouched. It is then restarted and
    replayed.
    """

    def load_tables(source_feeds: FeedFolder) -> dict[str, DataFrame]:
        run_daily(source_feeds, lakehouse, only=DRILL_TABLES)
        return {name: lakehouse.read(name) for name in DRILL_TABLES}

    stages = {"rows_before": load_tables(feeds.before(cutoff))}

    *completed_tables, interrupted_table, _ = DRILL_TABLES
    run_daily(feeds, lakehouse, only=completed_tables)
    target = lakehouse.table(interrupted_table)
    pending_change = TABLES[interrupted_table].next_change(
        Tables(feeds), target, target.version()
    )
    if pending_change is not None:
        target.stage(pending_change)

    stages["rows_after"] = load_tables(feeds)
    stages["rows_after_replay"] = load_tables(feeds)
    # Committed files are immutable, so each DataFrame still reads the snapshot from its stage.
    count_dfs = (
        df.selectExpr(f"'{name}' AS table_name", f"count(*) AS {stage}")
        for stage, tables in stages.items()
        for name, df in tables.items()
    )
    return (
        union_by_name(*count_dfs)
        .groupBy("table_name")
        .agg(*(F.max(name).alias(name) for name in stages))
    )
