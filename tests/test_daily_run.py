"""End-to-end tests for the daily run: incremental loads, reruns, failures and restarts."""

import json
from dataclasses import replace
from datetime import timedelta

import pytest

from govlake.layers import forecast
from govlake.plans.catalog import TABLES
from govlake.plans.daily import IncompleteRun, Status, run_daily
from govlake.plans.lakehouse import Lakehouse, Tables
from govlake.plans.loads.from_tables import EnrichedLog
from govlake.plans.maintenance import merge_shares_keeping_skipped, upsert_job_runs
from govlake.plans.policy import Policy
from govlake.queries import expected
from govlake.queries.defaults import RUN_DATE
from govlake.queries.index import REPORTS, entry_points, needs_feeds
from govlake.sources.feeds import FeedFolder
from govlake.storage.tables import StoredTable, ValidationError
from tests.support import (
    assert_same_rows,
    expected_result,
    fetch_time,
    write_feed_file,
    records,
    run_checks_concurrently,
    collect_tuples,
)
from tests.unruly_feeds import FETCH_TIMESTAMPS

LOOKUP_COLUMNS = {"item_name", "item_type", "dataset_name", "workspace_name"}
LAKEHOUSE_REPORTS = {
    name: report
    for name, report in entry_points(REPORTS).items()
    if name in expected.definitions() and not needs_feeds(report)
}


@pytest.fixture(scope="module")
def feeds(spark, unruly_folder):
    return FeedFolder(spark, unruly_folder)


@pytest.fixture(scope="module")
def grown(spark, feeds, tmp_path_factory):
    """Build a lakehouse with an empty initial load followed by three incremental loads."""
    lakehouse = Lakehouse(spark, str(tmp_path_factory.mktemp("lakehouse")))
    for cutoff in (FETCH_TIMESTAMPS[0], FETCH_TIMESTAMPS[4], FETCH_TIMESTAMPS[11]):
        run_daily(feeds.before(cutoff), lakehouse, cutoff.date())
    run_daily(feeds, lakehouse, RUN_DATE)
    return lakehouse


@pytest.fixture
def fresh(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lakehouse"))


def get_statuses(outcomes):
    return {name: outcome.status for name, outcome in outcomes.items()}


@pytest.fixture(scope="module")
def grown_tables(feeds, grown, request):
    def compare(name):
        incremental_df = grown.read(name)
        full_build_df = Tables(feeds, run_date=RUN_DATE)[name]
        assert incremental_df.dtypes == full_build_df.dtypes
        load_time_columns = []
        if isinstance(TABLES[name], EnrichedLog):
            bronze_columns = set(grown.read(TABLES[name].inputs[0]).columns)
            assert bronze_columns <= set(incremental_df.columns)
            load_time_columns = LOOKUP_COLUMNS - bronze_columns
        assert_same_rows(
            incremental_df.drop(*load_time_columns),
            full_build_df.drop(*load_time_columns),
        )

    return run_checks_concurrently(request, compare)


@pytest.mark.parametrize("name", TABLES)
def test_incremental_loads_match_full_build(grown_tables, name):
    grown_tables[name].result()


@pytest.fixture(scope="module")
def lakehouse_reports(spark, unruly_folder, grown, request):
    def compare(name):
        result_df = LAKEHOUSE_REPORTS[name](spark, grown.path)
        assert_same_rows(result_df, expected_result(unruly_folder, name))

    return run_checks_concurrently(request, compare)


@pytest.mark.parametrize(
    "name", ["cleanup_list", "cleanup_kpis", "items_by_lifecycle", "idle_item_cost"]
)
def test_cleanup_reports_use_requested_date(spark, unruly_folder, grown, name):
    report = LAKEHOUSE_REPORTS[name]
    later_date = RUN_DATE + timedelta(140)
    assert_same_rows(
        report(spark, grown.path, later_date), report(spark, unruly_folder, later_date)
    )


def test_rerun_writes_no_new_versions(feeds, grown):
    versions_before = [grown.table(name).version() for name in TABLES]
    assert set(get_statuses(run_daily(feeds, grown, RUN_DATE)).values()) == {
        Status.UP_TO_DATE
    }
    assert [grown.table(name).version() for name in TABLES] == versions_before


def test_new_run_date_rebuilds_only_date_dependent_tables(feeds, fresh):
    table_names = [
        "bronze_items",
        *TABLES["fact_item_lifecycle"].inputs,
        "fact_item_lifecycle",
    ]
    run_daily(feeds, fresh, RUN_DATE, only=table_names)
    idle_days = dict(
        collect_tuples(
            fresh.read("fact_item_lifecycle"), "item_id", "days_since_last_seen"
        )
    )

    later_date = RUN_DATE + timedelta(10)
    outcomes = run_daily(
        feeds, fresh, later_date, only=["dim_item", "fact_item_lifecycle"]
    )
    assert get_statuses(outcomes) == {
        "dim_item": Status.UP_TO_DATE,
        "fact_item_lifecycle": Status.LOADED,
    }
    assert_same_rows(
        fresh.read("fact_item_lifecycle").select("item_id", "days_since_last_seen"),
        [(item_id, days and days + 10) for item_id, days in idle_days.items()],
    )


def test_policy_change_rebuilds_dependent_tables(feeds, fresh):
    table_names = ["bronze_cu_buckets", "fact_capacity_forecast", "fact_item_lifecycle"]
    run_daily(feeds, fresh, RUN_DATE, only=table_names[:2])
    run_daily(
        feeds,
        fresh,
        RUN_DATE,
        only=table_names,
        policy=Policy(0, 1000, horizon_weeks=3),
    )
    forecast_counts_df = (
        fresh.read("fact_capacity_forecast").where("is_forecast").groupBy("sku").count()
    )
    assert set(collect_tuples(forecast_counts_df, "count")) == {(3,)}
    statuses = set(
        collect_tuples(fresh.read("fact_item_lifecycle"), "lifecycle_status")
    )
    assert statuses == {("Inactive",), ("No Activity Recorded",)}


def test_log_fact_table_appends_until_schema_changes(feeds, fresh, monkeypatch):
    table_names = ["bronze_job_history", "silver_job_history", "fact_item_job_history"]
    table_spec = TABLES[table_names[-1]]
    fact_table = fresh.table(table_names[-1])
    run_daily(feeds.before(FETCH_TIMESTAMPS[3]), fresh, only=table_names)
    first_version = fact_table.version()
    run_daily(feeds, fresh, only=table_names)
    appended_df = fact_table.read()
    assert first_version.folders.keys() < fact_table.version().folders.keys()

    run_daily(feeds, fresh, only=table_names, rebuild=True)
    assert len(fact_table.version().folders) == 1
    assert_same_rows(fact_table.read(), appended_df)

    narrow_spec = replace(
        table_spec, build=lambda jobs_df: table_spec.build(jobs_df).select("job_id")
    )
    monkeypatch.setitem(TABLES, table_spec.name, narrow_spec)
    run_daily(feeds, fresh, only=table_names)
    assert_same_rows(fact_table.read(), appended_df.select("job_id"))


def inject_build_failures(monkeypatch, name, times):
    """Make a table's first ``times`` builds fail, and return a list that records each attempt."""
    attempts, original_build = [], TABLES[name].build

    def flaky_build(*inputs):
        attempts.append(name)
        if len(attempts) <= times:
            raise OSError("storage is unreachable")
        return original_build(*inputs)

    monkeypatch.setitem(TABLES, name, replace(TABLES[name], build=flaky_build))
    return attempts


CAPACITY_TABLES = [
    "bronze_capacities",
    "silver_capacities",
    "dim_capacity",
    "bronze_gateways",
]


def test_failing_table_is_retried_twice(feeds, fresh, monkeypatch):
    attempts = inject_build_failures(monkeypatch, "silver_capacities", times=2)
    outcomes = run_daily(feeds, fresh, only=CAPACITY_TABLES, retry_wait_seconds=0)
    assert len(attempts) == 3
    assert set(get_statuses(outcomes).values()) == {Status.LOADED}


def test_failed_table_blocks_downstream_tables_until_next_run(
    feeds, fresh, monkeypatch
):
    inject_build_failures(monkeypatch, "silver_capacities", times=3)
    with pytest.raises(IncompleteRun) as exc_info:
        run_daily(feeds, fresh, only=CAPACITY_TABLES, retry_wait_seconds=0)
    assert get_statuses(exc_info.value.outcomes) == {
        "bronze_capacities": Status.LOADED,
        "bronze_gateways": Status.LOADED,
        "silver_capacities": Status.FAILED,
        "dim_capacity": Status.HELD_BACK,
    }
    assert fresh.published() == ["bronze_capacities", "bronze_gateways"]

    assert get_statuses(run_daily(feeds, fresh, only=CAPACITY_TABLES)) == {
        "bronze_capacities": Status.UP_TO_DATE,
        "bronze_gateways": Status.UP_TO_DATE,
        "silver_capacities": Status.LOADED,
        "dim_capacity": Status.LOADED,
    }


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda df: df.union(df), "unreconciled_weeks"),
        (lambda df: df.where("month(week_start_date) != 7"), "broken_forecast_series"),
    ],
)
def test_forecast_that_fails_validation_is_not_published(
    feeds, fresh, damage, complaint
):
    table_spec = replace(
        TABLES["fact_capacity_forecast"],
        build=lambda daily_df, **kwargs: damage(
            forecast.fact_capacity_forecast(daily_df, **kwargs)
        ),
    )
    with pytest.raises(ValidationError, match=complaint):
        table_spec.load(Tables(feeds), fresh.table(table_spec.name))
    assert fresh.published() == []


def test_load_records_summary_and_skipped_row_count(unruly_folder, feeds, fresh):
    run_daily(feeds, fresh, only=["bronze_refresh_history", "bronze_item_users"])
    assert_same_rows(
        fresh.table("bronze_refresh_history").read_report(),
        expected_result(unruly_folder, "refresh_status_counts"),
    )
    failed_calls = feeds["share_lookups"].where("status_code >= 400").count()
    assert (
        fresh.table("bronze_item_users").version().progress["rows_skipped"]
        == failed_calls
        > 0
    )


def test_audit_log_preserves_all_source_fields(spark, unruly_folder, feeds):
    events_df = entry_points()["bronze_activity_events"](spark, unruly_folder)
    assert_same_rows(
        events_df.drop("raw_json"), expected_result(unruly_folder, "loaded_events")
    )
    source_rows = records(feeds["activity_log"])
    source_by_key = {
        (row["event_id"], row.pop("ingestion_ts")): row for row in source_rows
    }
    for event_id, ingestion_ts, raw_json in collect_tuples(
        events_df, "event_id", "ingestion_ts", "raw_json"
    ):
        non_null_fields = {
            name: v
            for name, v in source_by_key[event_id, ingestion_ts].items()
            if v is not None
        }
        assert json.loads(raw_json) == non_null_fields


def test_refresh_keeps_first_status_and_load_time_dataset_name(spark, tmp_path, fresh):
    table_names = ["bronze_refresh_history", "silver_refresh_history"]
    daily_polls = [
        ("Old", "r1", "Unknown"),
        ("New", "r1", "Failed"),
        ("New", "r2", "Completed"),
    ]
    for day_number, (name, refresh_id, status) in enumerate(daily_polls, start=1):
        last_refresh = {"request_id": refresh_id, "status": status}
        row = {
            "ingestion_ts": fetch_time(day_number),
            "item_id": "d",
            "dataset_id": "d",
        }
        write_feed_file(tmp_path, "item_scans", [{**row, "item_name": name}])
        write_feed_file(
            tmp_path, "refresh_polls", [{**row, "last_refresh": last_refresh}]
        )
        run_daily(FeedFolder(spark, str(tmp_path)), fresh, only=table_names)
    assert_same_rows(
        fresh.read("silver_refresh_history").select(
            "refresh_id", "status", "dataset_name"
        ),
        [("r1", "Unknown", "Old"), ("r2", "Completed", "New")],
    )


def test_job_upserts_are_order_independent_and_idempotent(
    spark, unruly_folder, feeds, tmp_path
):
    runs_table = StoredTable(spark, str(tmp_path))
    lookups_df = feeds["job_lookups"]
    for timestamps in (
        FETCH_TIMESTAMPS[9:],
        FETCH_TIMESTAMPS[0:9:2],
        FETCH_TIMESTAMPS[1:9:2],
        FETCH_TIMESTAMPS[3:5],
    ):
        upsert_job_runs(
            runs_table, lookups_df.where(lookups_df.ingestion_ts.isin(timestamps))
        )
    expected_rows = expected_result(unruly_folder, "job_runs_upsert")
    assert_same_rows(runs_table.read().drop("first_seen_week"), expected_rows)


def test_skipped_share_lookups_are_recorded_once(spark, feeds, tmp_path):
    history_table, skipped_table = (
        StoredTable(spark, str(tmp_path / name)) for name in "ab"
    )
    for batch_feeds in (feeds.before(FETCH_TIMESTAMPS[6]), feeds, feeds):
        merge_shares_keeping_skipped(
            history_table, skipped_table, batch_feeds["share_lookups"]
        )
    failed_df = feeds["share_lookups"].where("status_code >= 400")
    assert_same_rows(
        skipped_table.read(), failed_df.select("ingestion_ts", "item_id", "status_code")
    )
