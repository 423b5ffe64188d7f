"""Capacity forecasting by least-squares linear regression on each SKU's weekly usage.

Telemetry is aggregated by week before any window or array operation, so the size of a SKU's
series is bounded by the number of weeks, regardless of the number of buckets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlake.functions.times import DAYS_PER_WEEK, SECONDS_PER_DAY, week_start
from govlake.operators.dedupe import exclude_known_keys
from govlake.operators.frames import union_by_name
from govlake.operators.joins import join_dimension

BUCKET_SECONDS = 30
HORIZON_WEEKS = 52
BAND_Z_SCORE = 1.96
MIN_CONFIDENT_WEEKS = 8
MIN_CONFIDENT_R_SQUARED = 0.5

# Caveat displayed with a projection, and the suffix appended when the history is short.
CAVEAT_TEMPLATE = "Projection based on %d week(s) of history%s"
SHORT_HISTORY_SUFFIX = " — confidence increases as history accumulates."

_SECONDS_PER_WEEK = SECONDS_PER_DAY * DAYS_PER_WEEK
# Floating-point sums of the same values can differ slightly depending on summation order.
_FLAT_TOLERANCE = 1e-13


def weekly_usage(daily: DataFrame) -> DataFrame:
    """Aggregate usage and telemetry coverage by SKU and week, with weeks starting on Monday.

    ``week_index`` numbers the observed weeks consecutively, skipping weeks without telemetry.
    """
    weeks = daily.groupBy("sku", week_start("date_id").alias("week_start_date")).agg(
        F.expr("sum(sum_cu) AS cu_actual"),
        F.expr("max(base_capacity_units) AS base_capacity_units"),
        F.expr("count(*) AS days_captured"),
        F.expr("sum(buckets_captured) AS buckets_captured"),
    )
    return weeks.selectExpr(
        "sku",
        "week_start_date",
        "row_number() OVER (PARTITION BY sku ORDER BY week_start_date) - 1 AS week_index",
        "cu_actual",
        "base_capacity_units",
        "days_captured",
        "buckets_captured",
        f"100 * buckets_captured / {_SECONDS_PER_WEEK // BUCKET_SECONDS} AS coverage_pct",
    )


def trend_fit(daily: DataFrame) -> DataFrame:
    """Return the regression coefficients, goodness of fit and forecast confidence per SKU."""
    return _fit_linear_trend(_build_weekly_series(daily)).select(
        "sku",
        "n_weeks",
        "last_actual_week",
        "mean_cu",
        "slope",
        "intercept",
        "r_squared",
        "residual_std",
        "forecast_confidence",
    )


def trend_residuals(daily: DataFrame) -> DataFrame:
    """Return the fitted value and residual for each SKU and observed week."""
    weeks = _fit_linear_trend(_build_weekly_series(daily)).selectExpr(
        "*", "inline(weeks)"
    )
    return weeks.selectExpr(
        "sku",
        "week_start_date",
        "x AS week_index",
        "cu_actual",
        "intercept + slope * x AS cu_fitted",
        "y - (intercept + slope * x) AS residual",
    )


def fact_capacity_forecast(
    daily: DataFrame, horizon_weeks: int = HORIZON_WEEKS, z_score: float = BAND_Z_SCORE
) -> DataFrame:
    """Return forecast, bounds and capacity limit for observed and ``horizon_weeks`` future weeks."""
    weeks = _fit_linear_trend(_build_weekly_series(daily)).selectExpr(
        "*", f"explode(sequence(0, size(weeks) + {horizon_weeks} - 1)) AS x"
    )
    projected_week = (
        f"date_add(last_actual_week, {DAYS_PER_WEEK} * (x - size(weeks) + 1))"
    )
    return weeks.select(
        "sku",
        F.expr(
            f"coalesce(get(weeks, x).week_start_date, {projected_week}) AS week_start_date"
        ),
        F.expr("get(weeks, x).cu_actual AS cu_actual"),
        *_forecast_band_columns(z_score),
        "capacity_weekly_cu_limit",
        F.expr("x >= n_weeks AS is_forecast"),
    )


def capacity_planning_summary(
    daily: DataFrame, capacities: DataFrame, horizon_weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Return the growth, headroom and projected saturation week for each capacity.

    Telemetry identifies only the SKU, so capacities with the same SKU get the same figures. A SKU
    with no matching capacity gets a null ``capacity_id``.
    """
    weeks_to_saturation_sql = f"""
        array_min(filter(
            sequence(1, {horizon_weeks}),
            k -> greatest(0D, intercept + slope * (n_weeks - 1 + k)) >= capacity_weekly_cu_limit
        )) AS weeks_ahead"""
    trends = _fit_linear_trend(_build_weekly_series(daily)).selectExpr(
        "*", weeks_to_saturation_sql, "element_at(weeks, -1).cu_actual AS latest_cu"
    )
    suffix = F.when(
        F.col("n_weeks") < MIN_CONFIDENT_WEEKS, SHORT_HISTORY_SUFFIX
    ).otherwise(".")
    per_sku = trends.withColumn(
        "confidence_caveat", F.format_string(CAVEAT_TEMPLATE, "n_weeks", suffix)
    )
    per_sku = per_sku.selectExpr(
        "sku",
        "slope AS growth_cu_per_week",
        "try_divide(100 * slope, mean_cu) AS growth_pct_per_week",
        """try_divide(100 * (capacity_weekly_cu_limit - latest_cu), capacity_weekly_cu_limit)
           AS current_headroom_pct""",
        f"capacity_weekly_cu_limit DIV {DAYS_PER_WEEK} AS capacity_daily_cu_limit",
        f"date_add(last_actual_week, {DAYS_PER_WEEK} * weeks_ahead) AS projected_saturation_date",
        "double(weeks_ahead) AS weeks_to_saturation",
        "n_weeks AS n_weeks_history",
        "r_squared",
        "forecast_confidence",
        "confidence_caveat",
    )
    # Unlike an outer join, an inner join can split skewed partitions if many capacities share a SKU.
    matched = join_dimension(per_sku, capacities, "sku", ["capacity_id"], how="inner")
    unmatched = exclude_known_keys(
        per_sku, capacities.select("sku").distinct(), ["sku"]
    )
    return union_by_name(matched, unmatched).select("capacity_id", *per_sku.columns)


def backtest(
    daily: DataFrame,
    min_train_weeks: int = MIN_CONFIDENT_WEEKS,
    z_score: float = BAND_Z_SCORE,
) -> DataFrame:
    """Run an expanding-window backtest, comparing each forecast with all later observed weeks."""
    splits = (
        _build_weekly_series(daily)
        .where(f"size(weeks) > {min_train_weeks}")
        .selectExpr(
            "*", f"explode(sequence({min_train_weeks}, size(weeks) - 1)) AS train_weeks"
        )
        .selectExpr(
            "sku",
            "train_weeks",
            "slice(weeks, train_weeks + 1, size(weeks)) AS later_weeks",
            "slice(weeks, 1, train_weeks) AS weeks",
        )
    )
    predictions = (
        _fit_linear_trend(splits)
        .selectExpr("*", "inline(later_weeks)")
        .select(
            "sku",
            "train_weeks",
            "week_start_date",
            F.expr("x - train_weeks + 1 AS horizon"),
            F.expr("y AS cu_actual"),
            *_forecast_band_columns(z_score),
        )
    )
    return predictions.selectExpr(
        "*", "try_divide(100 * (cu_forecast - cu_actual), cu_actual) AS error_pct"
    )


def _build_weekly_series(daily: DataFrame) -> DataFrame:
    """Return one row per SKU with a sorted ``weeks`` array of (x, y) points and its weekly limit."""
    point = "struct(week_index AS x, coalesce(cu_actual, 0D) AS y, week_start_date, cu_actual)"
    return (
        weekly_usage(daily)
        .groupBy("sku")
        .agg(
            F.expr(f"sort_array(collect_list({point})) AS weeks"),
            F.try_multiply(
                F.max("base_capacity_units"), F.lit(_SECONDS_PER_WEEK)
            ).alias("capacity_weekly_cu_limit"),
        )
    )


def _fit_linear_trend(series: DataFrame) -> DataFrame:
    """Fit a least-squares line to ``weeks``. Slope and intercept are null for a single week.

    Sums use deviations from the mean and residuals, which is numerically stable when totals are
    large and the fit is close. For x = 0..n-1, the sum of squared deviations of x is
    n(n^2 - 1)/12.
    """

    def sum_over_weeks(term: str) -> str:
        return f"aggregate(weeks, 0D, (so_far, p) -> so_far + {term})"

    stats = series.selectExpr(
        "*",
        "bigint(size(weeks)) AS n_weeks",
        "element_at(weeks, -1).week_start_date AS last_actual_week",
        "(size(weeks) - 1) / 2 AS mean_x",
        f"{sum_over_weeks('p.y')} / size(weeks) AS mean_cu",
        f"""array_max(weeks.y) - array_min(weeks.y) <= {_FLAT_TOLERANCE} * abs(weeks[0].y)
            AS is_flat""",
    )
    covariation = (
        f"IF(is_flat, 0D, {sum_over_weeks('(p.x - mean_x) * (p.y - mean_cu)')})"
    )
    coefficients = stats.selectExpr(
        "*",
        f"try_divide({covariation}, n_weeks * (n_weeks * n_weeks - 1) / 12) AS slope",
    ).selectExpr("*", "mean_cu - slope * mean_x AS intercept")
    sums_of_squares = coefficients.selectExpr(
        "*",
        f"{sum_over_weeks('pow(p.y - mean_cu, 2)')} AS total_squares",
        f"""IF(is_flat OR n_weeks < 3, 0D, {sum_over_weeks("pow(p.y - intercept - slope * p.x, 2)")})
            AS residual_squares""",
    )
    return sums_of_squares.selectExpr(
        "*",
        "IF(is_flat, NULL, 1 - try_divide(residual_squares, total_squares)) AS r_squared",
        "sqrt(residual_squares / greatest(n_weeks - 1, 1)) AS residual_std",
    ).selectExpr(
        "*",
        f"""CASE WHEN n_weeks < {MIN_CONFIDENT_WEEKS} THEN 'Low'
                 WHEN r_squared >= {MIN_CONFIDENT_R_SQUARED} THEN 'High'
                 ELSE 'Medium' END AS forecast_confidence""",
    )


def _forecast_band_columns(z_score: float) -> list[Column]:
    """Return the forecast at ``x`` and its bounds, floored at 0. All are 0 if there is no fit."""
    forecast = F.expr("intercept + slope * x")
    margin = F.col("residual_std") * z_score
    columns = {
        "cu_forecast": forecast,
        "cu_forecast_lower": forecast - margin,
        "cu_forecast_upper": forecast + margin,
    }
    return [
        F.greatest(column, F.lit(0.0)).alias(name) for name, column in columns.items()
    ]
