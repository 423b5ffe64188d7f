"""Tests that sketch-based reports stay within their error bounds."""

import math

import pytest

from govlake.queries import access, capacity, expected
from govlake.reports.access import approx_active_users
from govlake.reports.capacity import approx_cu_percentiles
from tests.support import duckdb_result, records, collect_tuples

FOLDER_FIXTURES = ["sample_folder", "unruly_folder", "empty_folder"]

EXACT_USERS_SQL = """
    SELECT strftime(date_id, '%Y-%m') AS month, grouping(workspace_id) = 1, workspace_id,
           count(*), count(DISTINCT user_id)
    FROM fact_activity WHERE date_id IS NOT NULL
    GROUP BY GROUPING SETS ((month, workspace_id), (month))"""

SORTED_LOADS_SQL = """
    SELECT sku, date_trunc('week', window_start_time)::DATE, list(cus ORDER BY cus)
    FROM bronze_cu_buckets WHERE cus IS NOT NULL GROUP BY ALL"""


@pytest.mark.parametrize("feeds", FOLDER_FIXTURES)
def test_active_users_are_within_tolerance_and_event_counts_are_exact(
    spark, request, feeds
):
    folder = request.getfixturevalue(feeds)
    exact = {
        r[:4]: r[4]
        for r in collect_tuples(
            duckdb_result(folder, expected.with_ctes(EXACT_USERS_SQL))
        )
    }
    estimated = {
        row[:4]: row[4]
        for row in collect_tuples(access.approx_active_users(spark, folder))
    }
    assert estimated == pytest.approx(exact, rel=0.04)


def test_approx_active_users_for_large_tenant(spark):
    activity_df = spark.range(600_000).selectExpr(
        "DATE '2025-03-01' AS date_id",
        "string(id % 3) AS workspace_id",
        "IF(id % 3 = 2, NULL, string(id % 150000)) AS user_id",
    )
    estimates = dict(
        collect_tuples(approx_active_users(activity_df), "workspace_id", "approx_users")
    )
    assert estimates == pytest.approx(
        {"0": 50_000, "1": 50_000, "2": 0, None: 100_000}, rel=0.04
    )


@pytest.mark.parametrize("feeds", FOLDER_FIXTURES)
def test_percentiles_are_input_values_within_rank_error_bound(spark, request, feeds):
    folder = request.getfixturevalue(feeds)
    sorted_cus = {
        r[:2]: r[2]
        for r in collect_tuples(
            duckdb_result(folder, expected.with_ctes(SORTED_LOADS_SQL))
        )
    }
    rows = collect_tuples(capacity.approx_cu_percentiles(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(sorted_cus)
    for sku, week, num_buckets, max_cu, *estimates in rows:
        values = sorted_cus[sku, week]
        assert (num_buckets, max_cu) == (len(values), values[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.001) * num_buckets), 1)
            assert (
                estimate
                in values[
                    min_rank - 1 : math.ceil((quantile + 0.001) * num_buckets) + 1
                ]
            )


def test_approx_percentiles_for_high_volume_week(spark):
    buckets_df = spark.range(300_000).selectExpr(
        "'F64' AS sku",
        "timestamp_seconds(0) AS window_start_time",
        "double(id * 7 % 300000) AS cus",
    )
    (row,) = records(approx_cu_percentiles(buckets_df))
    estimates = (row["p50_cu"], row["p95_cu"], row["p99_cu"])
    assert estimates == pytest.approx((150_000, 285_000, 297_000), abs=300)
