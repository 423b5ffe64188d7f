"""Test SCD Type 2 histories against a sequential snapshot simulation and known results."""

import json
import random
from dataclasses import replace
from functools import partial

import pytest

from govlake.layers import bronze_history, silver
from govlake.operators.history import change_log, state_as_of
from govlake.plans.catalog import BRONZE, TABLES
from govlake.plans.lakehouse import Tables
from govlake.plans.maintenance import merge_item_snapshots
from govlake.plans.policy import Policy
from govlake.sources.feeds import FeedFolder
from govlake.sources.fetches import Fetches
from govlake.storage.tables import StoredTable
from tests.support import (
    assert_same_rows,
    day,
    make_feed,
    fetch_time,
    run_checks_concurrently,
    collect_tuples,
)
from tests.unruly_feeds import FETCH_TIMESTAMPS

VERSION_COLUMNS = ("item_id", "item_name", "description", "ingestion_ts", "valid_to")


def make_scan(number, item="a", name="Sales", hour=6, **extra_fields):
    return {
        "item_id": item,
        "ingestion_ts": fetch_time(number, hour),
        "item_name": name,
        **extra_fields,
    }


def build_item_history(spark, scans, **options):
    return bronze_history.items(
        Fetches(make_feed(spark, "item_scans", scans), **options)
    )


def generate_random_scans(snapshot_count):
    rng = random.Random(snapshot_count)
    scans = []
    for snapshot_index in range(snapshot_count):
        time_kwargs = {
            "number": 1 + snapshot_index // 2,
            "hour": 6 + snapshot_index % 2,
        }
        scans.append(make_scan(item="steady", **time_kwargs))
        for item in "abcdefgh":
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 3])):
                name = rng.choice(["x"] * 12 + ["y", None])
                scans.append(
                    make_scan(
                        item=item,
                        name=name,
                        description=rng.choice("pq"),
                        **time_kwargs,
                    )
                )
    return scans


def compute_expected_history(scans):
    open_versions, closed_versions = {}, []
    for snapshot_ts in sorted({row["ingestion_ts"] for row in scans}):
        snapshot_items = {}
        rows = [row for row in scans if row["ingestion_ts"] == snapshot_ts]
        for row in sorted(
            rows, key=lambda r: (r["item_name"] or "", r.get("description") or "")
        ):
            snapshot_items.setdefault(
                row["item_id"], (row["item_name"], row.get("description"))
            )
        for item, version in list(open_versions.items()):
            if item not in snapshot_items or snapshot_items[item][0] != version[1]:
                closed_versions.append((*open_versions.pop(item), snapshot_ts.date()))
        for item, values in snapshot_items.items():
            open_versions.setdefault(item, (item, *values, snapshot_ts))
    return closed_versions + [(*version, None) for version in open_versions.values()]


@pytest.mark.parametrize("snapshots", [1, 2, 61, 62, 63, 124, 140])
def test_history_matches_sequentially_applied_snapshots(spark, snapshots):
    scans = generate_random_scans(snapshots)
    assert_same_rows(
        build_item_history(spark, scans).select(*VERSION_COLUMNS),
        compute_expected_history(scans),
    )


def test_history_is_unchanged_when_fetches_exceed_max_listed(spark):
    scans = generate_random_scans(30)
    assert_same_rows(
        build_item_history(spark, scans, max_listed=5).select(*VERSION_COLUMNS),
        compute_expected_history(scans),
    )


def test_fetch_calendar_is_unchanged_when_fetches_exceed_max_listed(spark):
    scans_df = make_feed(spark, "item_scans", generate_random_scans(9))
    listed_fetches = Fetches(scans_df)
    joined_fetches = Fetches(scans_df, max_listed=2)
    assert_same_rows(
        joined_fetches.first_of_each_day(), listed_fetches.first_of_each_day()
    )
    assert_same_rows(
        scans_df.select(joined_fetches.first_time()),
        scans_df.select(listed_fetches.first_time()),
    )


def test_state_as_of_returns_last_snapshot_of_day(spark):
    scans = generate_random_scans(12)
    history_df = build_item_history(spark, scans)
    for day_number in (1, 4, 6):
        expected_ids = {
            (row["item_id"],)
            for row in scans
            if row["ingestion_ts"] == fetch_time(day_number, 7)
        }
        assert_same_rows(
            state_as_of(history_df, day(day_number)).select("item_id"),
            list(expected_ids),
        )


@pytest.mark.parametrize(
    ("scans", "validity"),
    [
        pytest.param(
            [make_scan(1), make_scan(2, description="new")],
            [(1, None)],
            id="untracked change",
        ),
        pytest.param(
            [make_scan(1, name=None), make_scan(2)],
            [(1, 2), (2, None)],
            id="null to value",
        ),
        pytest.param(
            [make_scan(1), make_scan(2, name="sales")],
            [(1, 2), (2, None)],
            id="case matters",
        ),
        pytest.param(
            [make_scan(1), make_scan(2, "b"), make_scan(3)],
            [(1, 2), (3, None)],
            id="gone and back",
        ),
        pytest.param(
            [make_scan(1), make_scan(1, name="B", hour=9)],
            [(1, 1), (1, None)],
            id="same day",
        ),
        pytest.param(
            [make_scan(1), make_scan(2, name="", display_name="Sales")],
            [(1, None)],
            id="display name",
        ),
    ],
)
def test_item_history_has_expected_validity_intervals(spark, scans, validity):
    versions_df = (
        build_item_history(spark, scans)
        .where("item_id = 'a'")
        .select("valid_from", "valid_to")
    )
    assert_same_rows(
        versions_df, [(day(start), end and day(end)) for start, end in validity]
    )


def test_change_log_records_item_lifecycle_events(spark):
    scans = [
        make_scan(1),
        make_scan(2, name="Draft"),
        make_scan(2, name="Costs", hour=9),
        make_scan(3, "b"),
        make_scan(4),
    ]
    versions_df = bronze_history.ITEMS.one_per_day(
        build_item_history(spark, scans)
    ).where("item_id = 'a'")
    assert_same_rows(
        change_log(versions_df, ["item_id"], ["item_name"]),
        [
            ("a", day(1), "created", None, "Sales"),
            ("a", day(2), "changed", "Sales", "Costs"),
            ("a", day(3), "retired", "Costs", None),
            ("a", day(4), "returned", "Costs", "Sales"),
        ],
    )


def test_item_version_uses_parent_attributes_as_of_valid_from(spark):
    workspace_scans = [
        {
            "workspace_id": "w",
            "ingestion_ts": fetch_time(day_number),
            "workspace_name": name,
        }
        for day_number, name in ((2, "Old"), (3, "New"), (4, "Newest"))
    ]
    workspaces_df = bronze_history.workspaces(
        Fetches(make_feed(spark, "workspace_scans", workspace_scans))
    )
    items_df = build_item_history(
        spark,
        [make_scan(1, workspace_id="w"), make_scan(3, name="B", workspace_id="w")],
    )
    assert_same_rows(
        silver.items(items_df, workspaces_df).select("valid_from", "workspace_name"),
        [(day(1), None), (day(3), "New")],
    )


def test_gateway_history_ignores_failed_and_malformed_responses(spark):
    # The key material is synthetic test data.
    def make_response_body(modulus):
        return json.dumps({"value": [{"id": "g", "publicKey": {"modulus": modulus}}]})

    pages = [
        (fetch_time(1), 200, make_response_body("not-a-key-1")),
        (fetch_time(2), 503, '{"value": []}'),
        (fetch_time(3), 200, '{"value": ['),
        (fetch_time(4), 200, make_response_body("not-a-key-2")),
        (fetch_time(5), 200, "{}"),
    ]
    history_df = bronze_history.gateways(
        Fetches(make_feed(spark, "gateway_pages", pages))
    )
    assert collect_tuples(history_df, "valid_from", "valid_to") == [(day(1), day(5))]
    assert "not-a-key" not in str(collect_tuples(history_df))


def test_malformed_array_element_does_not_revoke_valid_shares(spark):
    # The malformed response bodies are synthetic test data.
    share = '{"identifier": "p", "reportUserAccessRight": "Read"}'
    arrays = [f"[{share}]", f'[7, {share}, "x", []]', f"[{share}]", f"[7, {share}]}}"]
    responses = [
        ("a", fetch_time(n), "Report", 200, f'{{"value": {v}}}')
        for n, v in enumerate(arrays, 1)
    ]
    history_df = bronze_history.item_users(
        Fetches(make_feed(spark, "share_lookups", responses))
    )
    assert_same_rows(
        history_df.select("principal_identifier", "valid_from", "valid_to"),
        [("p", day(1), day(4)), (None, day(2), day(3))],
    )


@pytest.mark.parametrize(
    ("keep_skipped", "validity"), [(False, [(1, 2), (4, 5)]), (True, [(1, 5)])]
)
def test_failed_share_lookups(spark, keep_skipped, validity):
    body = '{"value": [{"identifier": "p", "reportUserAccessRight": "Read"}]}'
    statuses = {1: 200, 2: 429, 3: 500, 4: 200, 6: 500}
    responses = [
        ("a", fetch_time(day_number), "Report", status, body)
        for day_number, status in statuses.items()
    ]
    lookups_df = make_feed(
        spark,
        "share_lookups",
        [*responses, ("other", fetch_time(5), "Report", 500, None)],
    )
    history_df = bronze_history.item_users(
        Fetches(lookups_df), keep_skipped=keep_skipped
    )
    assert_same_rows(
        history_df.select("valid_from", "valid_to"),
        [(day(start), day(end)) for start, end in validity],
    )


@pytest.fixture(scope="module")
def stepwise_loads(spark, unruly_folder, tmp_path_factory, request):
    feeds = FeedFolder(spark, unruly_folder)
    folder = tmp_path_factory.mktemp("stepwise")

    def check_incremental_load(name, keep_skipped):
        make_tables = partial(Tables, policy=Policy(keep_skipped=keep_skipped))
        target = StoredTable(spark, str(folder / f"{name}-{keep_skipped}"))
        table = replace(TABLES[name], report=None)
        for cutoff in (
            FETCH_TIMESTAMPS[0],
            FETCH_TIMESTAMPS[4],
            FETCH_TIMESTAMPS[5],
            FETCH_TIMESTAMPS[7],
        ):
            table.load(make_tables(feeds.before(cutoff)), target)
        assert table.load(make_tables(feeds), target)
        assert not table.load(make_tables(feeds), target)
        assert_same_rows(target.read(), table.derive(make_tables(feeds)))

    return run_checks_concurrently(request, check_incremental_load)


@pytest.mark.parametrize(
    ("name", "keep_skipped"),
    [(table.name, False) for table in BRONZE]
    + [(table.name, True) for table in BRONZE if "keep_skipped" in table.settings],
)
def test_incremental_load_matches_full_load(stepwise_loads, name, keep_skipped):
    stepwise_loads[name, keep_skipped].result()


def test_merge_does_not_rewrite_closed_versions(spark, tmp_path):
    target = StoredTable(spark, str(tmp_path))
    merge_item_snapshots(
        target, make_feed(spark, "item_scans", [make_scan(1), make_scan(2, name="B")])
    )
    (closed_partition,) = [
        folder for folder in target.version().folders if folder.endswith("false")
    ]
    merge_item_snapshots(
        target, make_feed(spark, "item_scans", [make_scan(3, name="C")])
    )
    assert closed_partition in target.version().folders
    assert target.version().row_count == 3


def test_late_snapshot_is_deferred_when_loaded_fetches_are_archived(
    spark, tmp_path, caplog
):
    target = StoredTable(spark, str(tmp_path))
    for scans in ([make_scan(5)], [make_scan(2, name="Stale")]):
        merge_item_snapshots(target, make_feed(spark, "item_scans", scans))
    assert collect_tuples(target.read(), "item_name", "is_current") == [("Sales", True)]
    assert len(target.version().progress["fetches"]) == 1
    assert "wait for archived fetches" in caplog.text
