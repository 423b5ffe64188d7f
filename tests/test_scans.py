"""Tests for how many times table loads scan their input. All events and items are synthetic."""

import uuid
from contextlib import suppress
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from govlake.operators.salting import Salting
from govlake.plans.catalog import TABLES
from govlake.plans.daily import run_daily
from govlake.plans.lakehouse import Lakehouse, Tables
from govlake.reports.load_checks import counts_by
from govlake.sources.feeds import FeedFolder
from govlake.sources.fetches import Fetches
from govlake.storage.tables import Change, StoredTable, Tally, ValidationError
from tests.support import (
    assert_same_rows,
    day,
    fetch_time,
    make_df,
    write_feed_file,
    collect_tuples,
)

EVENT_COUNT = 600
AUDIT_LOG_TABLES = ["bronze_activity_events", "silver_activity_events"]
SUMMARY_TABLES = ["dim_date", "fact_item_lifecycle"]
ITEMS = ["item-1", "item-2", "shared", "unused"]


@pytest.fixture
def lakehouse(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lakehouse"))


@pytest.fixture
def load(spark, tmp_path, lakehouse):
    """Return a helper that loads the named tables and returns the number of rows read."""
    run = partial(
        run_daily, FeedFolder(spark, str(tmp_path)), lakehouse, day(9), retries=0
    )
    return lambda *names: count_rows_read(spark, lambda: run(only=names))


def count_rows_read(spark, action) -> int:
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    rows_read = 0
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Long sessions quickly evict skipped stages from the status store; those read no rows.
        with suppress(Py4JJavaError):
            rows_read += jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
    return rows_read


def write_event_batch(folder, day_number):
    """Write a batch in which every event appears twice and some have a null time, activity or item."""
    events = [
        {
            "event_id": f"{day_number}-{n}",
            "ingestion_ts": fetch_time(day_number),
            "creation_time": f"{day(day_number)}T01:00:00" if n % 5 else None,
            "activity": ["View", None][n % 2],
            "object_id": [f"item-{day_number}", "shared", None][n % 3],
        }
        for n in range(EVENT_COUNT // 2)
    ]
    write_feed_file(folder, "activity_log", 2 * events)


def assert_summaries_match_feeds(spark, folder, lakehouse):
    expected_tables = Tables(FeedFolder(spark, str(folder)), run_date=day(9))
    for name in SUMMARY_TABLES:
        assert_same_rows(lakehouse.read(name), expected_tables[name])


def test_audit_log_row_counts_need_no_extra_scan(tmp_path, lakehouse, load):
    write_event_batch(tmp_path, 1)
    bronze, silver = AUDIT_LOG_TABLES
    # One scan each for batch sizes, lineage, the write and the read-back.
    assert load(bronze) // EVENT_COUNT == 4
    # One scan each for hot item keys, irregular events and the write; half for the deduplicated read-back.
    assert load(silver) == 3.5 * EVENT_COUNT
    assert_same_rows(
        lakehouse.table(bronze).read_report(),
        [(day(1), "View", 300), (day(1), None, 300)],
    )
    assert_same_rows(
        lakehouse.table(silver).read_report(), [("View", None, 150), (None, None, 150)]
    )
    assert [lakehouse.table(name).version().row_count for name in AUDIT_LOG_TABLES] == [
        600,
        300,
    ]


def test_backfill_exceeding_sort_limit_uses_multiple_passes(
    tmp_path, lakehouse, load, monkeypatch
):
    monkeypatch.setattr(Fetches.sorted_by_day, "__defaults__", ((), 100))
    metrics = [
        {"item_id": str(n), "ingestion_ts": fetch_time(n % 2)} for n in range(200)
    ]
    write_feed_file(tmp_path, "item_metrics", metrics)
    # Five scans: batch sizes, the pass count, two sort passes and the read-back.
    assert load("bronze_item_metrics") // 200 == 5
    assert list(lakehouse.table("bronze_item_metrics").version().folders.values()) == [
        100,
        100,
    ]


@pytest.mark.parametrize("count", [0, 5, 90])
def test_salt_and_row_counts_are_computed_in_one_scan(spark, count):
    df = spark.range(count).selectExpr("id", "nullif(id % 2, 0) AS key")
    results = []
    measure = partial(Salting.measure, df, "key", ["id"], rows_per_salt=10)
    assert count_rows_read(spark, lambda: results.append(measure())) == count
    assert (results[0].row_count, results[0].salts is not None) == (count, count == 90)


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_row_count_report_handles_empty_loads_and_detects_missing_rows(
    spark, tmp_path, monkeypatch, partition_by
):
    table = StoredTable(spark, str(tmp_path))
    original_write = DataFrameWriter.parquet
    count_report = Tally(partial(counts_by, columns=["day", "n"]), "row_count")

    def write_rows(*rows):
        rows = make_df(spark, "day date, n int", rows)
        return table.write(
            Change(rows, partition_by=partition_by, tally=count_report)
        ).row_count

    def write_with_missing_row(writer, path):
        if Path(path).name.startswith("load="):
            filtered_writer = writer._df.where("n IS NULL").write
            writer = (
                filtered_writer.partitionBy(partition_by)
                if partition_by
                else filtered_writer
            )
        original_write(writer, path)

    assert write_rows() == 0
    assert write_rows((day(1), None), (day(1), None), (day(2), 7)) == 3
    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_missing_row)
    with pytest.raises(ValidationError, match="wrote 2 rows, read 1"):
        write_rows((day(3), None), (day(3), 7))
    assert table.version().row_count == 3


def test_history_report_covers_full_table_without_scanning_it(
    tmp_path, lakehouse, load
):
    name = "bronze_capacities"
    history_table = lakehouse.table(name)
    for day_number, (capacity_ids, expected_counts) in enumerate(
        [("", (0, 0)), ("aab", (2, 2)), ("bc", (3, 2))]
    ):
        scans = [
            {"capacity_id": key, "ingestion_ts": fetch_time(day_number)}
            for key in capacity_ids
        ]
        write_feed_file(tmp_path, "capacity_scans", scans)
        load(name)
        assert collect_tuples(history_table.read_report()) == [expected_counts]
    assert (
        TABLES[name]._report(history_table, history_table.version()).inputFiles() == []
    )


def test_dim_date_and_lifecycle_do_not_rescan_fact_tables(
    spark, tmp_path, lakehouse, load
):
    write_event_batch(tmp_path, 1)
    write_feed_file(
        tmp_path,
        "item_scans",
        [{"item_id": key, "ingestion_ts": fetch_time(1)} for key in ITEMS],
    )
    load("fact_activity", "dim_item", "fact_refresh", "fact_item_job_history")
    assert (
        0
        < load(*SUMMARY_TABLES)
        < lakehouse.table("fact_activity").version().row_count / 4
    )
    assert_summaries_match_feeds(spark, tmp_path, lakehouse)


def test_summaries_include_loads_written_without_report(
    spark, tmp_path, lakehouse, load, monkeypatch
):
    write_feed_file(
        tmp_path,
        "item_scans",
        [{"item_id": key, "ingestion_ts": fetch_time(1)} for key in ITEMS],
    )
    fact_table = TABLES["fact_activity"]
    for day_number, table in enumerate(
        [replace(fact_table, tally=None), fact_table], start=1
    ):
        monkeypatch.setitem(TABLES, fact_table.name, table)
        write_event_batch(tmp_path, day_number)
        load(*AUDIT_LOG_TABLES, fact_table.name)
    load(*SUMMARY_TABLES)
    assert len(lakehouse.table(fact_table.name).version().folders) == 2
    assert_summaries_match_feeds(spark, tmp_path, lakehouse)
