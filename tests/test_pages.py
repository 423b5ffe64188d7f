"""Tests that feed rows round-trip through raw JSON pages unchanged."""

import json
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from govlake.plans.lakehouse import Tables
from govlake.sources.feeds import FeedFolder
from govlake.sources.pages import PAGE_LAYOUTS, read_pages
from govlake.storage.tables import ValidationError
from tests.support import (
    assert_same_rows,
    fetch_time,
    write_feed_file,
    records,
    collect_tuples,
)

INGESTION_METADATA = {"ingestion_ts": "2025-03-01T06:00:00Z"}


def make_payload(row, fields):
    def serialize(value):
        if isinstance(value, dict):
            return make_payload(value, fields)
        return value.isoformat() if isinstance(value, datetime) else value

    return {
        fields[column]: serialize(value)
        for column, value in row.items()
        if column in fields
    }


def write_pages(path, pages):
    path.write_text("\n".join(json.dumps(page) for page in pages))
    return str(path)


def make_query_result(rows):
    return {"results": [{"tables": [{"rows": rows}]}]}


@pytest.mark.parametrize("name", PAGE_LAYOUTS)
def test_feed_round_trips_through_pages(spark, unruly_folder, tmp_path, name):
    layout = PAGE_LAYOUTS[name]
    source_df = FeedFolder(spark, unruly_folder)[name]
    rows_by_page = {}
    for index, row in enumerate(records(source_df)):
        page_key = (row["ingestion_ts"].isoformat(), index % 3)
        rows_by_page.setdefault(page_key, []).append(make_payload(row, layout.fields))
    is_listing = layout.records.isidentifier()
    pages = [
        {
            "ingestion_ts": ts,
            **({layout.records: rows} if is_listing else make_query_result(rows)),
        }
        for (ts, _), rows in rows_by_page.items()
    ]
    write_pages(
        tmp_path / f"{name}.json",
        pages + [INGESTION_METADATA] * (not layout.is_snapshot),
    )
    parsed_df = FeedFolder(spark, str(tmp_path))[name]
    assert parsed_df.dtypes == source_df.dtypes
    assert_same_rows(parsed_df.drop("extra_json"), source_df.drop("extra_json"))


def test_unmapped_audit_fields_are_preserved_as_json(spark, tmp_path):
    unmapped_fields = {"ConsumptionMethod": "Web", "Nested": {"n": [1, None]}}
    page = {
        **INGESTION_METADATA,
        "next": "x",
        "activityEventEntities": [{"Id": "e", **unmapped_fields}],
    }
    (tmp_path / "page.json").write_text(json.dumps(page, indent=2))
    events_df = read_pages(spark, str(tmp_path), "activity_log", page_per_file=True)
    ((event_id, ingestion_ts, extra_json),) = collect_tuples(
        events_df, "event_id", "ingestion_ts", "extra_json"
    )
    assert (event_id, ingestion_ts, json.loads(extra_json)) == (
        "e",
        fetch_time(1),
        unmapped_fields,
    )


def test_casts_numeric_formats_and_nulls_invalid_values(spark, tmp_path):
    raw_values = [64, 64.0, "64", 6.4e1, "many", None]
    rows = [
        {"MetricsByItem[count_users]": n, "MetricsByItem[Throttling (min)]": n}
        for n in raw_values
    ]
    pages = [
        {**INGESTION_METADATA, **make_query_result(rows)},
        {**INGESTION_METADATA, "results": []},
    ]
    metrics_df = read_pages(
        spark, write_pages(tmp_path / "a.json", pages), "item_metrics"
    )
    assert (
        collect_tuples(metrics_df, "count_users", "throttling_min")
        == [(64, 64.0)] * 4 + [(None, None)] * 2
    )


def test_missing_records_fail_validation(spark, tmp_path):
    path = write_pages(
        tmp_path / "a.json", [{**INGESTION_METADATA, "value": [{"id": "c"}]}]
    )
    assert read_pages(spark, path, "capacity_scans", expected_records=1).count() == 1
    with pytest.raises(ValidationError):
        read_pages(spark, path, "capacity_scans", expected_records=2)


def test_reads_pages_recursively_along_with_parquet_files(spark, tmp_path):
    (tmp_path / "item_scans.json" / "march").mkdir(parents=True)
    for relative_path, item_id in (("a.json", "top"), ("march/b.json", "nested")):
        page = {**INGESTION_METADATA, "itemEntities": [{"id": item_id}]}
        write_pages(tmp_path / "item_scans.json" / relative_path, [page])
    write_feed_file(
        tmp_path, "item_scans", [{"item_id": "table", "ingestion_ts": fetch_time(1)}]
    )
    feeds = FeedFolder(spark, str(tmp_path))
    history_df = Tables(feeds)["bronze_items"].select("item_id", "is_current")
    assert_same_rows(history_df, [("top", True), ("nested", True), ("table", True)])
    with pytest.raises(ValueError, match="raw pages"):
        feeds.stream("item_scans")


def test_error_page_raises_for_snapshot_feed_but_not_audit_log(spark, tmp_path):
    # The error response is synthetic.
    pages = [
        {**INGESTION_METADATA, "itemEntities": [{"id": "a"}]},
        {**INGESTION_METADATA, "error": {"code": "Busy"}},
    ]
    path = write_pages(tmp_path / "a.json", pages)
    assert read_pages(spark, path, "activity_log").isEmpty()
    with pytest.raises(PySparkException, match="error page"):
        read_pages(spark, path, "item_scans").count()


def test_truncated_page_raises(spark, tmp_path):
    # The malformed page is synthetic.
    (tmp_path / "a.json").write_text(
        json.dumps({**INGESTION_METADATA, "value": [{"id": "c"}]})[:-2]
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        collect_tuples(read_pages(spark, str(tmp_path), "capacity_scans"))


def test_page_without_ingestion_ts_raises(spark, tmp_path):
    path = write_pages(tmp_path / "a.json", [{"value": [{"id": "c"}]}])
    with pytest.raises(PySparkException, match="no valid ingestion_ts"):
        read_pages(spark, path, "capacity_scans").collect()
