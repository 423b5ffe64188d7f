WITH points AS (
    SELECT sku, week_start_date, cu_actual, week_index AS x, false AS is_forecast FROM weekly_usage
    UNION ALL
    SELECT sku, last_actual_week + 7 * k::INT, NULL, n_weeks - 1 + k, true
    FROM (SELECT *, unnest(generate_series(1, 52)) AS k FROM capacity_trend_fit)
), limits AS (
    SELECT sku, 604800 * max(base_capacity_units) AS capacity_weekly_cu_limit
    FROM silver_daily_utilization GROUP BY sku
)
SELECT sku, week_start_date, cu_actual,
       greatest(0, intercept + slope * x) AS cu_forecast,
       greatest(0, intercept + slope * x - 1.96 * residual_std) AS cu_forecast_lower,
       greatest(0, intercept + slope * x + 1.96 * residual_std) AS cu_forecast_upper,
       capacity_weekly_cu_limit, is_forecast
FROM points JOIN capacity_trend_fit USING (sku) JOIN limits USING (sku)
