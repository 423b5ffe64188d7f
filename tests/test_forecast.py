"""Tests for the capacity forecast against known expected values."""

from datetime import date, timedelta

import numpy as np
import pytest
from pytest import approx

from govlake.layers import forecast
from tests.support import make_df, records, collect_tuples

MONDAY = date(2025, 1, 6)
WEEKLY_LIMIT = 604_800


def week_start(week_index):
    return MONDAY + timedelta(weeks=week_index)


def make_daily_df(spark, totals, weeks=None):
    """Create daily usage with one row per week, dated Wednesday, for a one-capacity-unit SKU."""
    rows = [
        (
            "F1",
            week_start(week_index) + timedelta(2),
            None if total is None else float(total),
            1,
            1,
        )
        for week_index, total in zip(weeks or range(len(totals)), totals, strict=True)
    ]
    schema = """
        sku string, date_id date, sum_cu double, base_capacity_units long, buckets_captured long"""
    return make_df(spark, schema, rows)


def fit(spark, totals, weeks=None):
    (row,) = records(forecast.trend_fit(make_daily_df(spark, totals, weeks)))
    return row


def run_planning_summary(spark, totals, capacities=("c",)):
    capacities_df = make_df(
        spark, "capacity_id string, sku string", [(name, "F1") for name in capacities]
    )
    return records(
        forecast.capacity_planning_summary(make_daily_df(spark, totals), capacities_df)
    )


def test_fit_recovers_exact_linear_trend_with_large_totals(spark):
    row = fit(spark, [1e12 + 5 * x for x in range(12)])
    assert (row["slope"], row["intercept"], row["r_squared"]) == approx((5, 1e12, 1))
    assert row["residual_std"] == approx(0, abs=1e-6)


def test_fit_matches_numpy(spark):
    totals = np.random.default_rng(1).normal(1000, 80, 20) + 9 * np.arange(20)
    slope, intercept = np.polyfit(range(20), totals, 1)
    residuals = totals - intercept - slope * np.arange(20)
    row = fit(spark, totals)
    assert (row["slope"], row["intercept"]) == approx((slope, intercept))
    assert row["r_squared"] == approx(1 - residuals.var() / totals.var())
    assert row["residual_std"] == approx(residuals.std(ddof=1))


@pytest.mark.parametrize(
    ("totals", "confidence"),
    [
        (range(7), "Low"),
        (range(8), "High"),
        ([5, 9] * 5, "Medium"),
        ([0.1] * 10, "Medium"),
    ],
)
def test_forecast_confidence(spark, totals, confidence):
    assert fit(spark, totals)["forecast_confidence"] == confidence


def test_trend_is_flat_when_totals_differ_only_by_floating_point_error(spark):
    row = fit(spark, [0.1 + 0.2, 0.3, 0.3, 0.3])
    assert (row["slope"], row["r_squared"], row["residual_std"]) == (0.0, None, 0.0)


def test_fit_ignores_gaps_between_weeks_and_treats_null_totals_as_zero(spark):
    assert fit(spark, [None, 10, 20], weeks=[0, 1, 5])["slope"] == approx(10)


def test_single_week_has_null_slope_and_forecasts_zero(spark):
    assert fit(spark, [500])["slope"] is None
    columns = ("cu_forecast", "cu_forecast_lower", "cu_forecast_upper")
    assert (
        collect_tuples(
            forecast.fact_capacity_forecast(make_daily_df(spark, [500])), *columns
        )
        == [(0, 0, 0)] * 53
    )


def test_forecast_bounds_are_computed_before_clamping_to_zero(spark):
    rows = records(
        forecast.fact_capacity_forecast(make_daily_df(spark, [60, 10, 30, 0]))
    )
    assert [row["week_start_date"] for row in rows] == [
        week_start(i) for i in range(56)
    ]
    assert [row["is_forecast"] for row in rows] == [False] * 4 + [True] * 52
    assert rows[4]["cu_forecast"] == rows[4]["cu_forecast_lower"] == 0
    assert rows[4]["cu_forecast_upper"] == approx(
        -15 + 1.96 * np.std([11, -23, 13, -1], ddof=1)
    )
    assert rows[-1]["cu_forecast_upper"] == 0


@pytest.mark.parametrize(
    ("totals", "weeks_left"),
    [
        pytest.param(
            [WEEKLY_LIMIT - 400, WEEKLY_LIMIT - 300], 3, id="reaches the limit exactly"
        ),
        pytest.param([WEEKLY_LIMIT + 1] * 2, 1, id="flat above the limit"),
        pytest.param([100, 100], None, id="flat below the limit"),
        pytest.param([100, 200], None, id="beyond the horizon"),
    ],
)
def test_projected_saturation(spark, totals, weeks_left):
    (row,) = run_planning_summary(spark, totals)
    assert row["weeks_to_saturation"] == weeks_left
    assert row["projected_saturation_date"] == (
        weeks_left and week_start(1 + weeks_left)
    )


def test_capacities_with_same_sku_have_identical_metrics(spark):
    first, second = run_planning_summary(
        spark, [WEEKLY_LIMIT / 8, WEEKLY_LIMIT / 4], capacities="ab"
    )
    assert {first.pop("capacity_id"), second.pop("capacity_id")} == {"a", "b"}
    assert first == second
    assert (first["current_headroom_pct"], first["capacity_daily_cu_limit"]) == (
        75,
        86_400,
    )
    assert first["confidence_caveat"] == (
        "Projection based on 2 week(s) of history — confidence increases as history accumulates."
    )
