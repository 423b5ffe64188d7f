"""Boundary tests for table and report rules, with hand-computed expected results."""

from datetime import timedelta

from govlake.layers import bronze_logs, gold, silver
from govlake.reports import access, capacity, cost, failures, lineage, workload
from tests.support import (
    assert_same_rows,
    day,
    make_feed,
    fetch_time,
    make_df,
    collect_tuples,
)

REFRESHES_SCHEMA = """
    refresh_id string, item_id string, date_id date, start_time timestamp, end_time timestamp,
    duration_seconds long, refresh_type string, is_failure boolean, error_json string"""
JOBS_SCHEMA = """
    job_id string, item_id string, date_id date, start_time timestamp, end_time timestamp,
    duration_seconds long, is_failure boolean, failure_error_code string, failure_message string"""
ACTIVITY_SCHEMA = """
    event_id string, item_id string, date_id date, creation_time timestamp, activity string,
    user_id string"""
METRICS_SCHEMA = """
    item_id string, ingestion_date date, billing_type string, sum_cu double, workspace_id string,
    artifact_kind string, sum_duration_s double, count_operations long"""
ONE_MICROSECOND = timedelta(microseconds=1)


def make_refresh(name, start_time, **more):
    return {"refresh_id": name, "item_id": "d", "start_time": start_time, **more}


def event(name, time, **more):
    return {"event_id": name, "item_id": "d", "creation_time": time, **more}


def test_lifecycle_boundaries(spark):
    expected_rows = [
        ("future", -1, "Active"),
        ("a", 45, "Active"),
        ("b", 46, "Inactive"),
        ("c", 60, "Inactive"),
        ("e", 61, "Cleanup Candidate"),
    ]
    events = [
        event(item, fetch_time(100 - idle_days, 23), item_id=item)
        for item, idle_days, _ in expected_rows
    ]
    expected_rows.append(("d", None, "No Activity Recorded"))
    lifecycle_df = gold.fact_item_lifecycle(
        make_df(spark, "item_id string", [row[:1] for row in expected_rows]),
        make_df(spark, REFRESHES_SCHEMA, [make_refresh("unfinished", fetch_time(99))]),
        make_df(spark, JOBS_SCHEMA, []),
        make_df(spark, ACTIVITY_SCHEMA, events),
        run_date=day(100),
    )
    assert_same_rows(
        lifecycle_df["item_id", "days_since_last_seen", "lifecycle_status"],
        expected_rows,
    )


def test_dim_date_starts_on_run_date_without_facts(spark):
    dim_date_df = gold.dim_date(
        make_df(spark, "date_id date", [(None,)]), run_date=day(1)
    )
    assert collect_tuples(dim_date_df)[0] == (
        day(1),
        2025,
        3,
        "March",
        1,
        "Saturday",
        "2025-03",
        True,
    )
    assert collect_tuples(dim_date_df, "date_id") == [
        (day(day_number),) for day_number in range(1, 32)
    ]


def test_metric_deltas_skip_missing_days_and_propagate_nulls(spark):
    cu_by_day = {1: 100.0, 2: 130.0, 4: 90.0, 5: None, 6: 95.0}
    rows = [
        {"item_id": "d", "ingestion_date": day(n), "sum_cu": cu}
        for n, cu in cu_by_day.items()
    ]
    deltas_df = silver.metric_deltas(make_df(spark, METRICS_SCHEMA, rows)).orderBy(
        "ingestion_date"
    )
    assert collect_tuples(deltas_df, "delta_cu") == [
        (None,),
        (30.0,),
        (-40.0,),
        (None,),
        (None,),
    ]


def test_failure_lookback_includes_lower_bound_and_excludes_refresh_start(spark):
    failed_refreshes = [
        make_refresh("r", fetch_time(2), is_failure=True),
        make_refresh("undated", None, is_failure=True),
    ]
    times = {
        "early": fetch_time(1) - ONE_MICROSECOND,
        "first": fetch_time(1),
        "last": fetch_time(2) - ONE_MICROSECOND,
        "late": fetch_time(2),
    }
    changes_df = failures.changes_before_failure(
        make_df(spark, REFRESHES_SCHEMA, failed_refreshes),
        make_df(spark, ACTIVITY_SCHEMA, map(event, times, times.values())),
    )
    assert_same_rows(
        changes_df.select("refresh_id", "event_id", "seconds_before"),
        [("r", "first", 86_400), ("r", "last", 1), ("undated", None, None)],
    )


def test_attribution_breaks_ties_by_earliest_request(spark):
    five_minutes = timedelta(minutes=5)
    on_demand_refreshes = [
        make_refresh(f"r{n}", fetch_time(n), refresh_type="OnDemand") for n in (1, 2)
    ]
    times = {
        "after": fetch_time(1) + five_minutes,
        "before": fetch_time(1) - five_minutes,
        "too far": fetch_time(2) + five_minutes + ONE_MICROSECOND,
    }
    requests = [
        event(name, time, activity="RefreshDataset") for name, time in times.items()
    ]
    attributed_df = failures.refresh_attribution(
        make_df(spark, REFRESHES_SCHEMA, on_demand_refreshes),
        make_df(spark, ACTIVITY_SCHEMA, requests),
    )
    assert_same_rows(
        attributed_df.select("refresh_id", "event_id"), [("r1", "before"), ("r2", None)]
    )


def test_unknown_outcome_ends_failure_streak(spark):
    outcomes = [True, True, None, False, True]
    runs = [
        make_refresh(f"r{n}", fetch_time(n), is_failure=failed)
        for n, failed in enumerate(outcomes)
    ]
    streaks_df = failures.failure_streaks(
        failures.refresh_runs(make_df(spark, REFRESHES_SCHEMA, runs))
    )
    assert_same_rows(
        streaks_df.select("first_run_id", "failures", "next_run_time"),
        [("r0", 2, fetch_time(2)), ("r4", 1, None)],
    )


def test_throttling_episode_spans_days_until_unthrottled_bucket(spark):
    step = timedelta(seconds=30)
    start, bucket_count = fetch_time(1, 23), 3 * 2880
    buckets = [
        {
            "sku": "F2",
            "window_start_time": start + index * step,
            "interactive_delay_pct": 100.0 if index == bucket_count else 101.0,
        }
        for index in range(bucket_count + 2)
    ]
    episodes_df = capacity.throttling_episodes(make_feed(spark, "cu_buckets", buckets))
    gap_start = start + bucket_count * step
    assert_same_rows(
        episodes_df.select("episode_start", "episode_end", "buckets"),
        [(start, gap_start, bucket_count), (gap_start + step, gap_start + 2 * step, 1)],
    )


def test_rightsizing_allows_one_percent_of_buckets_over_capacity(spark):
    cu_values = [8 * 30.0] * 99 + [1e6]
    buckets = [
        {
            "sku": "F64",
            "window_start_time": fetch_time(n),
            "cus": cu,
            "base_capacity_units": 64,
        }
        for n, cu in enumerate(cu_values)
    ]
    rightsizing_df = capacity.capacity_rightsizing(
        make_feed(spark, "cu_buckets", buckets)
    )
    assert collect_tuples(rightsizing_df) == [("F64", 100, 64, 8, 99.0, "shrink")]


def test_usage_window_covers_14_days_before_snapshot(spark):
    usage_df = make_df(
        spark, "item_id string, date_id date, sum_cu double", [("d", day(20), 10.0)]
    )
    events = [event(f"e{n}", fetch_time(n), date_id=day(n)) for n in (5, 6, 19, 20, 21)]
    comparison_df = cost.cost_vs_usage(
        usage_df,
        make_df(spark, ACTIVITY_SCHEMA, events),
        make_df(spark, REFRESHES_SCHEMA, []),
    )
    assert collect_tuples(
        comparison_df, "activity_events", "activity_events_14d", "cu_per_event"
    ) == [(1, 2, 5.0)]


def test_share_is_unused_after_more_than_45_days(spark):
    schema = """
        item_id string, principal_identifier string, principal_type string, access_right string,
        user_type string"""
    shares_df = make_df(
        spark, schema, [("d", name, "User", "Read", None) for name in ("A", "B", "C")]
    )
    events = [
        event("1", fetch_time(55), user_id="a"),
        event("2", fetch_time(54), user_id="b"),
    ]
    unused_df = access.unused_shares(
        shares_df, make_df(spark, ACTIVITY_SCHEMA, events), day(100)
    )
    assert_same_rows(
        unused_df.select("principal_identifier", "days_unused"),
        [("B", 46), ("C", None)],
    )


def test_concurrency_spans_midnight_and_treats_end_time_as_exclusive(spark):
    hours_by_start = {
        fetch_time(1, 23): 27,
        fetch_time(3, 1): 2,
        fetch_time(3, 2): 1,
        fetch_time(3, 9): None,
    }
    runs = [
        ("c", start, hours and 3600 * hours) for start, hours in hours_by_start.items()
    ]
    schema = "capacity_id string, start_time timestamp, duration_seconds long"
    assert_same_rows(
        workload.run_concurrency(make_df(spark, schema, runs)),
        [
            ("c", day(1), 1, 1, fetch_time(1, 23)),
            ("c", day(2), 0, 1, fetch_time(2, 0)),
            ("c", day(3), 2, 2, fetch_time(3, 1)),
        ],
    )


def test_previous_day_runs_count_toward_peak_unless_ending_at_midnight(spark):
    runs = [("over", fetch_time(1, 23), 7200), ("until", fetch_time(1, 23), 3600)] * 5
    runs += [("over", fetch_time(2, 12), 60), ("until", fetch_time(2, 23), 3600)]
    schema = "capacity_id string, start_time timestamp, duration_seconds long"
    assert_same_rows(
        workload.run_concurrency(make_df(spark, schema, runs)).where(
            f"date_id > '{day(1)}'"
        ),
        [
            ("over", day(2), 1, 5, fetch_time(2, 0)),
            ("until", day(2), 1, 1, fetch_time(2, 23)),
        ],
    )


def test_chargeback_falls_back_to_metrics_workspace_for_unknown_item(spark):
    usage_rows = [("moved", "old", 50.0), ("gone", "old", 30.0), ("lost", None, 20.0)]
    schema = "item_id string, workspace_id string, sum_cu double, date_id date"
    charges_df = cost.workspace_chargeback(
        make_df(spark, schema, [(*row, day(2)) for row in usage_rows]),
        make_df(spark, "item_id string, workspace_id string", [("moved", "new")]),
        make_df(spark, "workspace_id string, workspace_name string", [("old", "Old")]),
        monthly_cost=1000,
    )
    assert_same_rows(
        charges_df.select("workspace_id", "workspace_name", "charge_usd"),
        [("new", None, 500.0), ("old", "Old", 300.0), (None, None, 200.0)],
    )


def test_only_completed_refresh_ends_outage(spark):
    statuses_by_dataset = {
        "fails later": [(1, "Failed"), (2, "Unknown"), (2, "Failed")],
        "still running": [(1, "Completed"), (2, "failed"), (3, "Unknown")],
        "recovers": [(1, "Failed"), (2, "Unknown"), (2, "Completed")],
    }
    polls = [
        {
            "dataset_id": name,
            "ingestion_ts": fetch_time(5 + poll_index),
            "last_refresh": {
                "request_id": f"{name} {run}",
                "start_time": f"{day(run)}T06:00:00",
                "status": status,
            },
        }
        for name, run_statuses in statuses_by_dataset.items()
        for poll_index, (run, status) in enumerate(run_statuses)
    ]
    latest_polls_df = bronze_logs.last_polls(make_feed(spark, "refresh_polls", polls))
    assert_same_rows(
        lineage.open_outages(bronze_logs.parse_refresh_polls(latest_polls_df)),
        [("fails later", fetch_time(1), 2), ("still running", fetch_time(2), 1)],
    )


def test_workspace_without_active_named_admin_is_ownerless(spark):
    grants = [
        ("attended", "Admin", "A"),
        ("attended", "Admin", "b"),
        ("left", "Admin", "b"),
        ("group", "Admin", None),
        ("viewed", "Viewer", "a"),
    ]
    names = ["attended", "left", "group", "viewed"]
    events = [
        event("1", fetch_time(55), user_id="a"),
        event("2", fetch_time(54), user_id="B"),
    ]
    ownerless_df = access.ownerless_workspaces(
        make_df(
            spark,
            "workspace_id string, workspace_name string",
            [(n, n) for n in [*names, "x"]],
        ),
        make_df(
            spark,
            "workspace_id string, item_id string",
            [(name, "i") for name in names],
        ),
        make_df(
            spark,
            "workspace_id string, role string, user_principal_name string",
            grants,
        ),
        make_df(spark, ACTIVITY_SCHEMA, events),
        day(100),
    )
    assert_same_rows(
        ownerless_df.select("workspace_id", "finding"),
        [
            ("left", "no active admin"),
            ("group", "no named admin"),
            ("viewed", "no admin"),
        ],
    )
