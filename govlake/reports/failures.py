"""Reports for root cause analysis of refresh and job failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.functions.json_text import string_field
from govlake.functions.times import (
    SECONDS_PER_DAY,
    add_seconds,
    seconds_between,
    week_start,
)
from govlake.operators.dedupe import first_per_key
from govlake.operators.frames import union_by_name
from govlake.operators.joins import range_join, join_dimension
from govlake.operators.ordered import with_previous_value
from govlake.operators.trailing import trailing_counts
from govlake.storage.scratch import materialize

LOOKBACK_SECONDS = SECONDS_PER_DAY
ATTRIBUTION_SECONDS = 300

_REFRESH_KEY = ("refresh_id", "item_id")
_RUN_COLUMNS = ("item_id", "date_id", "start_time", "duration_seconds", "is_failure")
_SLOTS_PER_LOOKBACK = 8


def events_before(
    runs: DataFrame, events: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Join each run to its item's events in the lookback window before the run started."""
    run_events = range_join(
        runs,
        events,
        "item_id",
        start=add_seconds("start_time", -lookback_seconds),
        end=F.col("start_time"),
        time="creation_time",
        slot_seconds=max(1, lookback_seconds // _SLOTS_PER_LOOKBACK),
    )
    return run_events.where("creation_time < start_time")


def changes_before_failure(
    refreshes: DataFrame, activity: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Join each failed refresh to its dataset's events in the lookback window.

    Failures with no matching events appear once, with null event columns.
    """
    failures = materialize(
        refreshes.where("is_failure").select(*_REFRESH_KEY, "start_time")
    )
    event_columns = ["event_id", "creation_time", "activity", "user_id"]
    failed_item_activity = activity.join(failures, "item_id", "left_semi")
    events = materialize(failed_item_activity.select("item_id", *event_columns))
    matched = events_before(failures, events, lookback_seconds)
    # An outer join cannot split a skewed item key, so find unmatched failures separately.
    event_times = events.selectExpr(
        "item_id", "creation_time AS time", "creation_time AS event_id"
    )
    failure_times = failures.withColumn("time", F.col("start_time"))
    event_counts = trailing_counts(
        failure_times, event_times, "item_id", lookback_seconds
    )
    unmatched = event_counts.where("prior_events = 0")
    return union_by_name(matched, unmatched).select(
        *failures.columns,
        *event_columns,
        seconds_between("creation_time", "start_time").alias("seconds_before"),
    )


def refresh_attribution(
    refreshes: DataFrame,
    activity: DataFrame,
    tolerance_seconds: int = ATTRIBUTION_SECONDS,
) -> DataFrame:
    """Attribute each on-demand refresh to the user of the nearest request in the audit log."""
    on_demand = refreshes.where("refresh_type = 'OnDemand'").select(
        *_REFRESH_KEY, "start_time", "is_failure"
    )
    request_columns = ["event_id", "user_id", "creation_time"]
    requests = activity.where("activity = 'RefreshDataset'").select(
        "item_id", *request_columns
    )
    candidates = range_join(
        on_demand,
        requests,
        "item_id",
        start=add_seconds("start_time", -tolerance_seconds),
        end=add_seconds("start_time", tolerance_seconds),
        time="creation_time",
        slot_seconds=max(1, tolerance_seconds),
    )
    # Add a fallback row with a null request per refresh, selected only when no request matches.
    time_diff = F.abs(F.unix_micros("creation_time") - F.unix_micros("start_time"))
    nearest_first = [time_diff.asc_nulls_last(), "creation_time", "event_id"]
    best_matches = first_per_key(
        union_by_name(on_demand, candidates), _REFRESH_KEY, nearest_first
    )
    return best_matches.select(*on_demand.columns, *request_columns)


def failures_by_gateway(
    refreshes: DataFrame, datasource_versions: DataFrame, gateway_versions: DataFrame
) -> DataFrame:
    """Join each failed refresh to its gateways and their status as of the failure date."""
    failures = refreshes.where("is_failure").select(*_REFRESH_KEY, "date_id")
    with_gateway_ids = join_dimension(
        failures,
        datasource_versions.where("gateway_id IS NOT NULL"),
        "item_id",
        ["datasource_id", "gateway_id"],
        dimension_key="dataset_id",
        as_of="date_id",
    )
    gateway_columns = {
        "gateway_name": "display_name",
        "gateway_status": "gateway_status",
    }
    return join_dimension(
        with_gateway_ids,
        gateway_versions,
        "gateway_id",
        gateway_columns,
        as_of="date_id",
    )


def refresh_runs(refreshes: DataFrame) -> DataFrame:
    """Normalize refreshes to the ``all_runs`` schema.

    A refresh error is usually JSON with a code and a description, but can be plain text.
    """
    error_columns = {
        "error_code": string_field("error_json", "errorCode"),
        "message": F.coalesce(
            string_field("error_json", "errorDescription"), "error_json"
        ),
    }
    return refreshes.withColumns(error_columns).selectExpr(
        "'refresh' AS run_kind", "refresh_id AS run_id", *_RUN_COLUMNS, *error_columns
    )


def all_runs(refreshes: DataFrame, jobs: DataFrame) -> DataFrame:
    """Union refreshes and job runs into a common schema, with ``run_kind`` as the discriminator."""
    job_runs = jobs.selectExpr(
        "'job' AS run_kind",
        "job_id AS run_id",
        *_RUN_COLUMNS,
        "failure_error_code AS error_code",
        "failure_message AS message",
    )
    return union_by_name(refresh_runs(refreshes), job_runs)


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Return streaks of consecutive failures per item. ``next_run_time`` is null if ongoing.

    Failures are grouped into streaks by the next run that did not fail.
    """
    keys = ["run_kind", "item_id"]
    outcomes = runs.selectExpr(
        *keys, "start_time", "run_id", "is_failure <=> true AS failed"
    )
    started_runs = materialize(outcomes.where("start_time IS NOT NULL"))
    run = F.struct("start_time", "run_id")
    latest_first = [F.desc("start_time"), F.desc("run_id")]
    with_streak_end = with_previous_value(
        started_runs, "ended_by", F.when(~F.col("failed"), run), keys, latest_first
    )
    streaks = (
        with_streak_end.where("failed")
        .groupBy(*keys, "ended_by")
        .agg(
            F.min(run).alias("first_run"),
            F.max("start_time").alias("last_failure_time"),
            F.count("*").alias("failures"),
        )
    )
    return streaks.selectExpr(
        *keys,
        "first_run.run_id AS first_run_id",
        "first_run.start_time AS first_failure_time",
        "last_failure_time",
        "failures",
        "ended_by.start_time AS next_run_time",
    )


def failure_causes(runs: DataFrame) -> DataFrame:
    """Aggregate failures, affected items and time lost by run kind, week and error code."""
    failed_runs = runs.where("is_failure")
    week = week_start("date_id").alias("week_start_date")
    return failed_runs.groupBy("run_kind", week, "error_code").agg(
        F.expr("count(*) AS failures"),
        F.expr("count(DISTINCT item_id) AS affected_items"),
        F.expr("coalesce(sum(duration_seconds), 0) AS lost_seconds"),
    )
