"""Test that incremental loads read and shuffle only new data and match a full build."""

import pytest

from govlake.plans.catalog import TABLES
from govlake.plans.daily import run_daily
from govlake.plans.lakehouse import Lakehouse, Tables
from govlake.plans.loads.digests import compute_digest, latest_per_item
from govlake.sources.feeds import FeedFolder
from govlake.storage.tables import Change, StoredTable
from tests.support import (
    assert_same_rows,
    day,
    fetch_time,
    make_df,
    write_feed_file,
    records,
    collect_tuples,
)
from tests.unruly_feeds import FETCH_TIMESTAMPS


@pytest.fixture
def feeds(spark, tmp_path):
    return FeedFolder(spark, str(tmp_path))


@pytest.fixture
def lakehouse(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lakehouse"))


def test_digest_reads_each_load_once_and_rebuilds_after_overwrite(spark, tmp_path):
    log_table = StoredTable(spark, str(tmp_path))
    files_read = []

    def digest_spy(df):
        files_read[:] = df.inputFiles()
        return latest_per_item("time")(df)

    def write_and_compute_digest(rows, **write_options):
        version = log_table.write(
            Change(make_df(spark, "item_id string, time int", rows), **write_options)
        )
        return compute_digest(
            log_table, version, digest_spy, log_table.companion("latest")
        )

    assert_same_rows(
        write_and_compute_digest([("a", 1), ("a", 5), (None, 2)]), [("a", 5), (None, 2)]
    )
    assert_same_rows(
        write_and_compute_digest([("b", None)]), [("a", 5), ("b", None), (None, 2)]
    )
    old_files = set(log_table.read().inputFiles())
    assert_same_rows(
        write_and_compute_digest([("a", 3), ("b", 4)]), [("a", 5), ("b", 4), (None, 2)]
    )
    assert files_read and old_files.isdisjoint(files_read)
    assert [
        "/_companions/latest/" in folder for folder in log_table.unused_folders()
    ] == [True, True]

    assert_same_rows(
        write_and_compute_digest([("c", 1)], replaces_all=True), [("c", 1)]
    )
    assert_same_rows(write_and_compute_digest([("a", 2)]), [("a", 2), ("c", 1)])


def test_reappearing_item_gets_last_activity_from_digest(tmp_path, feeds, lakehouse):
    log_tables = ["bronze_activity_events", "silver_activity_events", "fact_activity"]
    run_options = {"only": [*log_tables, "fact_item_lifecycle"]}
    for day_number, (scanned_item, accessed_item) in enumerate(
        ["aa", "bb", "ab"], start=1
    ):
        fetch_metadata = {"ingestion_ts": fetch_time(day_number)}
        event = {
            "event_id": str(day_number),
            "creation_time": f"{day(day_number)}T01:00:00",
        }
        write_feed_file(
            tmp_path, "item_scans", [{**fetch_metadata, "item_id": scanned_item}]
        )
        write_feed_file(
            tmp_path,
            "activity_log",
            [{**fetch_metadata, **event, "object_id": accessed_item}],
        )
        run_daily(feeds, lakehouse, day(day_number), **run_options)
    lifecycle_df = lakehouse.read("fact_item_lifecycle")
    assert collect_tuples(lifecycle_df, "item_id", "days_since_last_seen") == [("a", 2)]


def test_late_buckets_update_only_affected_days(tmp_path, feeds, lakehouse):
    batches = [[(1, 23), (2, 0), (3, 5)], [(2, 9), (3, 5), (4, 1)], [(4, 1)]]
    for day_number, window_starts in enumerate(batches, start=5):
        bucket = {
            "sku": "F2",
            "ingestion_ts": fetch_time(day_number),
            "cus": float(day_number),
        }
        write_feed_file(
            tmp_path,
            "cu_buckets",
            [{**bucket, "window_start_time": fetch_time(*s)} for s in window_starts],
        )
        run_daily(
            feeds, lakehouse, only=["bronze_cu_buckets", "silver_daily_utilization"]
        )
    assert_same_rows(
        lakehouse.read("silver_daily_utilization").select(
            "date_id", "buckets_captured", "sum_cu"
        ),
        [(day(1), 1, 5.0), (day(2), 2, 11.0), (day(3), 1, 5.0), (day(4), 1, 6.0)],
    )


def test_deltas_handle_missing_days_and_late_snapshots(tmp_path, feeds, lakehouse):
    table_names = ["bronze_item_metrics", "silver_item_metrics"]
    for day_number, items in ((1, "ab"), (2, "a"), (4, "a"), (5, "ab"), (3, "ab")):
        snapshot = {
            "ingestion_ts": fetch_time(day_number),
            "sum_cu": float(day_number**2),
        }
        write_feed_file(
            tmp_path, "item_metrics", [{**snapshot, "item_id": item} for item in items]
        )
        run_daily(feeds, lakehouse, only=table_names)
    expected_deltas = {
        "a": {1: None, 2: 3.0, 3: 5.0, 4: 12.0, 5: 9.0},
        "b": {1: None, 3: 8.0, 5: 24.0},
    }
    assert_same_rows(
        lakehouse.read("silver_item_metrics").select(
            "item_id", "ingestion_date", "delta_cu"
        ),
        [
            (item, day(n), delta)
            for item, by_day in expected_deltas.items()
            for n, delta in by_day.items()
        ],
    )


def test_late_snapshot_is_backfilled_when_feed_is_complete(tmp_path, feeds, lakehouse):
    for day_number, name in ((1, "Sales"), (3, "Sales"), (2, "Draft"), (4, "Costs")):
        scan = {
            "item_id": "a",
            "ingestion_ts": fetch_time(day_number),
            "item_name": name,
        }
        write_feed_file(tmp_path, "item_scans", [scan])
        run_daily(feeds, lakehouse, only=["bronze_items"])
    assert lakehouse.table("bronze_items").version().row_count == 4
    assert_same_rows(
        lakehouse.read("bronze_items"), TABLES["bronze_items"].derive(Tables(feeds))
    )


def test_fetches_split_across_batches_match_full_load(
    spark, unruly_folder, tmp_path, feeds, lakehouse
):
    bronze_tables = [
        "bronze_items",
        "bronze_activity_events",
        "bronze_item_metrics",
        "bronze_job_history",
    ]
    table_names = [
        *bronze_tables,
        "silver_activity_events",
        "silver_item_metrics",
        "fact_activity",
    ]
    full_feeds = FeedFolder(spark, unruly_folder)
    rows_by_feed = {
        feed: records(full_feeds[feed])
        for name in bronze_tables
        for feed in TABLES[name].inputs
    }

    def assign_batch(row_index, row):
        if row["ingestion_ts"] < FETCH_TIMESTAMPS[5]:
            return 0
        return 1 if row_index % 2 and row["ingestion_ts"] < FETCH_TIMESTAMPS[9] else 2

    for batch in range(3):
        for feed, feed_rows in rows_by_feed.items():
            write_feed_file(
                tmp_path,
                feed,
                [
                    row
                    for n, row in enumerate(feed_rows)
                    if assign_batch(n, row) == batch
                ],
            )
        run_daily(feeds, lakehouse, only=table_names)
    for name in table_names:
        load_time_columns = ["item_name", "item_type", "workspace_name"] * (
            name not in bronze_tables
        )
        stored_df = lakehouse.read(name)
        expected_df = Tables(full_feeds)[name]
        assert_same_rows(
            stored_df.drop(*load_time_columns), expected_df.drop(*load_time_columns)
        )
    retained_loads = {
        folder[:11]
        for folder in lakehouse.table("silver_activity_events").version().folders
    }
    assert retained_loads == {"load=000001", "load=000003"}


def test_late_snapshot_is_deferred_until_archive_is_restored(
    tmp_path, feeds, lakehouse
):
    scans = [
        {"item_id": "a", "ingestion_ts": fetch_time(n), "item_name": str(n)}
        for n in (1, 2, 3, 4)
    ]
    write_feed_file(tmp_path, "item_scans", scans)
    scans_df = feeds["item_scans"]
    history_table = lakehouse.table("bronze_items")
    for available_days, expected_names in (
        ((1, 3), "13"),
        ((2, 4), "134"),
        ((1, 2, 3, 4), "1234"),
    ):
        available_df = scans_df.where(
            scans_df.ingestion_ts.isin([fetch_time(n) for n in available_days])
        )
        TABLES["bronze_items"].load(Tables({"item_scans": available_df}), history_table)
        assert_same_rows(
            history_table.read().select("item_name"),
            [(name,) for name in expected_names],
        )
