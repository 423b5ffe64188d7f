"""Tests that compare each entry point with its independently written DuckDB reference query."""

import pytest

from govlake.queries import expected
from govlake.queries.index import entry_points
from tests.support import (
    assert_same_rows,
    expected_result,
    run_checks_concurrently,
    collect_tuples,
)

QUERIES = entry_points()
QUERIES_WITH_SQL = [name for name in QUERIES if name in expected.definitions()]


@pytest.fixture(
    scope="module", params=["sample_folder", "unruly_folder", "empty_folder"]
)
def comparisons(spark, request):
    folder = request.getfixturevalue(request.param)

    def compare(name):
        assert_same_rows(QUERIES[name](spark, folder), expected_result(folder, name))

    return run_checks_concurrently(request, compare)


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("cleanup_list", "days_since_last_seen", True),
        ("items_by_lifecycle", "tracked_items", True),
        ("failures_by_item", "failed_refreshes", True),
        ("refresh_health", "failed_refreshes", True),
        ("cu_by_item", "total_cu_item_trend", True),
        ("cu_by_date", "date_id", False),
        ("forecast_by_week", "week_start_date", False),
    ],
)
def test_report_is_sorted_with_nulls_last(
    spark, unruly_folder, name, column, descending
):
    values = [
        value
        for (value,) in collect_tuples(QUERIES[name](spark, unruly_folder), column)
    ]
    non_null_values = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert len(set(non_null_values)) > 1
    assert values == non_null_values + [None] * (len(values) - len(non_null_values))
