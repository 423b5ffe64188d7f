"""Streaming jobs match batch results regardless of file arrival order or restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from govlake.sources.feeds import FeedFolder
from govlake.storage.tables import StoredTable
from govlake.streaming import jobs
from tests.support import (
    assert_same_rows,
    fetch_time,
    write_feed_file,
    records,
    collect_tuples,
)

ORDER_INDEPENDENT_JOBS = [
    (jobs.ActivityCounts, "stream_activity_counts", ["activity_log"]),
    (jobs.DailyUtilization, "silver_daily_utilization", ["cu_buckets"]),
    (jobs.FailureAlerts, "stream_failure_alerts", ["refresh_polls", "activity_log"]),
    (jobs.JobRuns, "job_runs_upsert", ["job_lookups"]),
    (jobs.ItemHistory, "bronze_items", ["item_scans"]),
]


def make_event(event_id, creation_time, object_id="d"):
    return {
        "event_id": event_id,
        "ingestion_ts": fetch_time(30),
        "creation_time": creation_time,
        "object_id": object_id,
    }


@pytest.mark.parametrize("stops_at", ["journal", "table"])
@pytest.mark.parametrize(
    "published", [False, True], ids=["before publish", "after publish"]
)
def test_recovers_from_mid_batch_failure_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, stops_at, published
):
    feeds = FeedFolder(spark, str(tmp_path))
    job = jobs.ActivityCounts(spark, str(tmp_path / "job"))
    write_feed_file(tmp_path, "activity_log", [make_event("a", "2025-03-01T10:00:00")])
    job.catch_up(feeds)
    write_feed_file(tmp_path, "activity_log", [make_event("b", "2025-03-01T10:30:00")])
    original_publish = StoredTable.publish

    def failing_publish(table, version):
        if published or not table.path.endswith(stops_at):
            original_publish(table, version)
        if table.path.endswith(stops_at):
            raise OSError("the machine went away")
        return version

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "publish", failing_publish)
        job.catch_up(feeds)
    assert collect_tuples(job.catch_up(feeds), "event_count") == [(2,)]
    assert job.journal.version().row_count == 2


def test_late_event_updates_next_day_alert_without_rewriting_other_partitions(
    spark, tmp_path
):
    feeds = FeedFolder(spark, str(tmp_path))
    job = jobs.FailureAlerts(spark, str(tmp_path / "job"))
    polls = [
        {
            "dataset_id": "d",
            "ingestion_ts": fetch_time(day_number),
            "last_refresh": {
                "request_id": request_id,
                "status": "Failed",
                "start_time": start,
            },
        }
        for day_number, request_id, start in (
            (11, "monday", "2025-03-10T01:00:00"),
            (25, "later", "2025-03-24T01:00:00"),
        )
    ]
    write_feed_file(tmp_path, "refresh_polls", polls)
    write_feed_file(tmp_path, "activity_log", [])
    job.catch_up(feeds)
    affected_folder, unaffected_folder = sorted(job.table.version().folders)

    write_feed_file(
        tmp_path, "activity_log", [make_event("sunday", "2025-03-09T01:00:00")]
    )
    alerts_df = job.catch_up(feeds).select("refresh_id", "prior_events")
    assert_same_rows(alerts_df, [("monday", 1), ("later", 0)])
    assert {
        affected_folder,
        unaffected_folder,
    } & job.table.version().folders.keys() == {unaffected_folder}


def test_small_batch_reaggregates_only_affected_day_and_hour(
    spark, tmp_path, monkeypatch
):
    feeds = FeedFolder(spark, str(tmp_path))
    job = jobs.ActivityCounts(spark, str(tmp_path / "job"))
    timestamps = ["2025-03-04T10:00:00", "2025-03-05T10:00:00", "2025-03-05T11:00:00"]
    write_feed_file(tmp_path, "activity_log", [make_event(ts, ts) for ts in timestamps])
    job.catch_up(feeds)
    unaffected_folder, _ = sorted(job.table.version().folders)
    original_summarize, calls = job.summarize, []

    def summarize_spy(df):
        calls.append((sorted(collect_tuples(df, "event_id")), len(df.inputFiles())))
        return original_summarize(df)

    monkeypatch.setattr(job, "summarize", summarize_spy)
    write_feed_file(
        tmp_path, "activity_log", [make_event("late", "2025-03-05T10:30:00")]
    )
    assert_same_rows(job.catch_up(feeds).select("event_count"), [(1,), (2,), (1,)])
    assert calls == [([(timestamps[1],), ("late",)], 2)]
    assert unaffected_folder in job.table.version().folders


def test_compacts_fragmented_journal_partition(spark, tmp_path):
    for event_id in "abacad":
        write_feed_file(
            tmp_path, "activity_log", [make_event(event_id, "2025-03-01T10:00:00")]
        )
    job = jobs.ActivityCounts(spark, str(tmp_path / "job"))
    job.max_pieces_per_day = 2
    result_df = job.catch_up(FeedFolder(spark, str(tmp_path)), max_files=1)
    assert collect_tuples(result_df, "event_count") == [(4,)]
    assert len(job.journal.version().folders) == 2


def test_running_stream_picks_up_new_files(spark, tmp_path):
    write_feed_file(tmp_path, "activity_log", [])
    job = jobs.ActivityCounts(spark, str(tmp_path / "job"))
    query = job.start(FeedFolder(spark, str(tmp_path)), every="200 milliseconds")
    try:
        query.processAllAvailable()
        write_feed_file(
            tmp_path, "activity_log", [make_event("a", "2025-03-01T10:00:00")]
        )
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(job.result(), "event_count") == [(1,)]


@pytest.mark.parametrize("job", jobs.STREAMS.values())
def test_stream_without_files_returns_empty_table_with_schema(spark, tmp_path, job):
    result_df = job(spark, str(tmp_path / "job")).catch_up(
        FeedFolder(spark, str(tmp_path))
    )
    assert result_df.columns and result_df.isEmpty()


@pytest.mark.parametrize("job", [jobs.ActivityCounts, jobs.FailureAlerts])
def test_stream_handles_sentinel_dates(spark, tmp_path, job):
    for day_number, ts in enumerate(["0001-01-01T00:00:00", "9999-12-31T23:59:59"]):
        refresh = {"request_id": ts, "status": "Failed", "start_time": ts}
        poll = {
            "dataset_id": "d",
            "ingestion_ts": fetch_time(day_number),
            "last_refresh": refresh,
        }
        write_feed_file(tmp_path, "refresh_polls", [poll])
        write_feed_file(tmp_path, "activity_log", [make_event(ts, ts)])
    assert (
        job(spark, str(tmp_path / "job"))
        .catch_up(FeedFolder(spark, str(tmp_path)))
        .count()
        == 2
    )
