"""Access audit tests with hand-computed expected results. All users and addresses are synthetic."""

import random

from pyspark.sql import functions as F

from govlake.operators.history import covered_periods, with_gaps
from govlake.operators.salting import ROWS_PER_SALT
from govlake.reports.principals import activity_access_audit, principal_access_review
from tests.support import (
    assert_same_rows,
    day,
    fetch_time,
    make_df,
    settings,
    count_shuffled_rows,
    collect_tuples,
)

VALIDITY_SCHEMA = "valid_from date, valid_to date"
ROLE_SCHEMA = "workspace_id string, principal_id string, user_principal_name string, principal_type string"
SHARE_SCHEMA = "item_id string, graph_id string, principal_identifier string, principal_type string"
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def run_access_audit(spark, events_df, items, roles, shares):
    return activity_access_audit(
        events_df,
        make_df(
            spark, f"item_id string, workspace_id string, {VALIDITY_SCHEMA}", items
        ),
        make_df(spark, f"{ROLE_SCHEMA}, {VALIDITY_SCHEMA}", roles),
        make_df(spark, f"{SHARE_SCHEMA}, {VALIDITY_SCHEMA}", shares),
    )


def run_single_user_audit(spark, event_count, days):
    """Audit `event_count` views of one item by one user, spread over `days` days."""
    events_df = spark.range(event_count, numPartitions=4).selectExpr(
        "string(id) AS event_id",
        f"date_add(DATE '{day(1)}', int(id % {days})) AS date_id",
        "'View' AS activity",
        "'kim' AS user_id",
        "'i' AS item_id",
    )
    roles = [("w", "kim", None, "User", day(3), day(5))]
    shares = [("i", "team", None, "Group", day(2), None)]
    return run_access_audit(spark, events_df, [("i", "w", day(1), None)], roles, shares)


def test_merges_overlapping_and_adjacent_validity_periods(spark):
    intervals = [(1, 4), (2, 3), (4, 5), (6, 6), (7, None), (8, 9)]
    versions_df = make_df(
        spark,
        f"k int, {VALIDITY_SCHEMA}",
        [(0, day(a), b and day(b)) for a, b in intervals],
    )
    assert_same_rows(
        covered_periods(versions_df, ["k"]), [(0, day(1), day(5)), (0, day(7), None)]
    )


def test_periods_and_gaps_cover_each_day_exactly_once(spark):
    periods = [(0, day(1), day(5)), (0, day(7), None), (None, day(2), day(3))]
    gaps = [
        (0, None, day(1)),
        (0, day(5), day(7)),
        (None, None, day(2)),
        (None, day(3), None),
    ]
    assert_same_rows(
        with_gaps(make_df(spark, f"k int, {VALIDITY_SCHEMA}", periods), ["k"]),
        [(*row, row in periods) for row in periods + gaps],
    )


def test_audit_uses_highest_priority_grant_valid_on_event_date(spark):
    items = [("i", "w", day(1), day(8)), ("i", None, day(8), None)]
    roles = [
        ("w", "id-1", "Kim@example.org", "User", day(2), day(4)),
        ("w", "id-2", "kim@example.org", "User", day(3), day(4)),
        ("w", "team", None, "Group", day(1), day(6)),
        ("w", "id-1", "kim@example.org", "User", day(8), None),
    ]
    shares = [
        ("i", None, "KIM@example.org", "User", day(3), day(5)),
        ("i", None, None, "None", day(7), day(8)),
    ]
    events = [(str(n), day(n), "View", "kim@EXAMPLE.org", "i") for n in range(9)]
    events += [
        ("nobody", day(2), "View", None, "i"),
        ("undated", None, "View", "id-1", "i"),
    ]
    event_schema = (
        "event_id string, date_id date, activity string, user_id string, item_id string"
    )
    audit_df = activity_access_audit(
        make_df(spark, event_schema, events),
        make_df(
            spark, f"item_id string, workspace_id string, {VALIDITY_SCHEMA}", items
        ),
        make_df(spark, f"{ROLE_SCHEMA}, {VALIDITY_SCHEMA}", roles),
        make_df(spark, f"{SHARE_SCHEMA}, {VALIDITY_SCHEMA}", shares),
    )
    expected_bases = (
        "unverified workspace workspace direct unverified none unverified none".split()
    )
    assert_same_rows(
        audit_df.select("event_id", "basis"),
        [(str(n), b) for n, b in enumerate(expected_bases, 1)],
    )


def test_audit_matches_python_reference_with_nulls_duplicates_and_invalid_periods(
    spark,
):
    choice = random.Random(3).choice
    ids = [None, "", *"abcdef"]
    names = [None, "", "kim", "KIM", "Äda", "äda", "lu", "mo", "jo"]
    days = [None, *map(day, range(1, 12))]
    principal_types = [None, "Group", "None", *["User"] * 9]
    events = [
        (choice([None, str(n)]), choice(days), None, choice(names), choice(ids))
        for n in range(900)
    ]
    items = 2 * [
        (choice(ids), choice(ids), choice(days), choice(days)) for _ in range(40)
    ]
    intervals = [
        (day(n), end)
        for n in range(1, 12)
        for end in (day(n), day(n + 1), day(n + 3), None)
    ]
    roles, shares = (
        2
        * [
            (*map(choice, (ids, names, names, principal_types)), *choice(intervals))
            for _ in range(50)
        ]
        for _ in range(2)
    )

    def get_valid_versions(versions, key, as_of):
        key_versions = [
            row for row in versions if key is not None and row[0] == key and row[-2]
        ]
        return [
            row
            for row in key_versions
            if row[-2] <= as_of and (row[-1] is None or as_of < row[-1])
        ]

    def get_access_basis(user, item, workspace, as_of):
        grants_by_basis = {
            "workspace": get_valid_versions(roles, workspace, as_of),
            "direct": get_valid_versions(shares, item, as_of),
        }
        for basis, grants in grants_by_basis.items():
            if user.lower() in [
                alias and alias.lower() for row in grants for alias in row[1:3]
            ]:
                return basis
        grantee_types = {
            row[3] for grants in grants_by_basis.values() for row in grants
        }
        return "unverified" if grantee_types & {"Group", "None"} else "none"

    expected_rows = [
        (
            event_id,
            event_date,
            activity,
            user,
            item,
            workspace,
            get_access_basis(user, item, workspace, event_date),
        )
        for event_id, event_date, activity, user, item in events
        if event_date and user is not None
        for workspace in {row[1] for row in get_valid_versions(items, item, event_date)}
    ]
    assert len({row[-1] for row in expected_rows}) == 4
    schema = (
        "event_id string, date_id date, activity string, user_id string, item_id string"
    )
    assert_same_rows(
        run_access_audit(spark, make_df(spark, schema, events), items, roles, shares),
        expected_rows,
    )
    assert_same_rows(
        run_access_audit(spark, make_df(spark, schema, []), items, [], []), []
    )


def test_shuffled_rows_stay_close_to_event_count_for_daily_access(spark):
    with settings(spark, NO_BROADCAST):
        assert (
            2000
            <= count_shuffled_rows(run_single_user_audit(spark, 2000, days=1000))
            < 2100
        )


def test_skewed_user_item_key_is_spread_across_partitions(spark):
    event_count = 8 * ROWS_PER_SALT
    with settings(
        spark, {**NO_BROADCAST, "spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        counts_df = (
            run_single_user_audit(spark, event_count, days=1)
            .groupBy(F.spark_partition_id())
            .count()
        )
        partition_sizes = [
            row_count for (row_count,) in collect_tuples(counts_df, "count")
        ]
    assert sum(partition_sizes) == event_count
    assert max(partition_sizes) < event_count / 2


def test_review_merges_transitive_aliases_and_counts_distinct_items(spark):
    roles = [
        ("w", "ID-1", "kim@example.org", "User", "Admin"),
        ("w", "id-2", "kim#EXT#@example.org", "User", "Viewer"),
        ("empty", "team", "", "Group", None),
        ("w", "", None, "User", "Admin"),
    ]
    shares = [
        (item, "id-2", "Kim@example.org", "User", None)
        for item in ("a", "apart", "gone")
    ]
    items = [("a", "w"), ("b", "w"), ("apart", None), ("unshared", None)]
    review_df = principal_access_review(
        make_df(spark, f"{ROLE_SCHEMA}, role string", roles),
        make_df(spark, f"{SHARE_SCHEMA}, user_type string", shares),
        make_df(spark, "item_id string, workspace_id string", items),
        make_df(
            spark,
            "user_id string, creation_time timestamp",
            [("Id-2", fetch_time(3)), ("id-1", fetch_time(2))],
        ),
    )
    assert_same_rows(
        review_df,
        [
            ("id-1", False, True, 1, 1, 3, 3, fetch_time(3)),
            ("team", True, False, 1, 0, 0, 0, None),
        ],
    )
