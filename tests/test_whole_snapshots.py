"""Completeness checks for paginated snapshots. All API responses are synthetic."""

import json
import uuid

from govlake.cli import main
from govlake.plans.inventory import load_inventory
from govlake.plans.lakehouse import Lakehouse
from govlake.sources.feeds import FeedFolder
from tests.support import assert_same_rows, day, fetch_time


def make_page(page_number, *item_ids, last=False):
    entities = [{"id": item_id} for item_id in item_ids]
    return {
        "page": page_number,
        "itemEntities": entities,
        "continuationToken": None if last else "next",
    }


def error(page_number):
    return {"page": page_number, "error": {"code": "Busy"}}


def write_snapshot_pages(folder, snapshot_day, *pages):
    feed_dir = folder / "item_scans.json"
    feed_dir.mkdir(exist_ok=True)
    lines = (
        json.dumps({"ingestion_ts": fetch_time(snapshot_day).isoformat(), **page})
        for page in pages
    )
    (feed_dir / f"{uuid.uuid4().hex}.json").write_text("\n".join(lines))


def test_incomplete_snapshots_are_reported_with_reasons(spark, tmp_path):
    write_snapshot_pages(
        tmp_path,
        1,
        make_page(1, "a"),
        make_page(1, "a"),
        make_page(2),
        make_page(3, "b", last=True),
    )
    write_snapshot_pages(
        tmp_path, 2, make_page(1, "a"), make_page(1, "a"), make_page(3, "b", last=True)
    )
    write_snapshot_pages(tmp_path, 3, make_page(2, "b", last=True))
    write_snapshot_pages(tmp_path, 4, make_page(1, "a"))
    write_snapshot_pages(tmp_path, 5, make_page(1, "a"), error(2))
    write_snapshot_pages(
        tmp_path, 6, make_page(1, "a"), error(2), make_page(2, "b", last=True)
    )
    write_snapshot_pages(tmp_path, 7, make_page(None, "a", last=True), error(None))
    write_snapshot_pages(tmp_path, 8, make_page(None, "a"))
    feeds = FeedFolder(spark, str(tmp_path))
    reasons = {2: "page missing", 3: "page missing", 5: "error page", 7: "error page"}
    reasons |= {4: "last page missing", 8: "last page missing"}
    assert_same_rows(
        feeds.held_back(),
        [("item_scans", fetch_time(n), r) for n, r in reasons.items()],
    )
    complete_df = feeds["item_scans"].select("ingestion_ts", "item_id").distinct()
    assert_same_rows(
        complete_df, [(fetch_time(n), item_id) for n in (1, 6) for item_id in "ab"]
    )


def test_late_page_expires_no_records_and_is_merged_in_snapshot_order(
    spark, tmp_path, capsys
):
    feeds = FeedFolder(spark, str(tmp_path))
    lakehouse = Lakehouse(spark, str(tmp_path / "lake"))
    write_snapshot_pages(tmp_path, 1, make_page(1, "a"), make_page(2, "b", last=True))
    write_snapshot_pages(tmp_path, 2, make_page(1, "a", "brief"))
    write_snapshot_pages(tmp_path, 3, make_page(1, "a"), make_page(2, "b", last=True))
    assert (
        main(["inventory", "--feeds", feeds.path, "--lakehouse", lakehouse.path]) == 0
    )
    assert "last page missing" in capsys.readouterr().out
    unchanged_rows = [("a", day(1), None), ("b", day(1), None)]
    assert_same_rows(
        lakehouse.read("bronze_items").select("item_id", "valid_from", "valid_to"),
        unchanged_rows,
    )

    write_snapshot_pages(tmp_path, 2, make_page(2, "b", last=True))
    load_result = load_inventory(feeds, lakehouse)
    versions_df = load_result.versions.select("entity_id", "valid_from", "valid_to")
    assert_same_rows(versions_df, [*unchanged_rows, ("brief", day(2), day(3))])
    assert load_result.changed and load_result.held_back.isEmpty()
    assert not load_inventory(feeds, lakehouse).changed
