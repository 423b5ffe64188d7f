WITH outlook AS (
    SELECT sku, max(capacity_weekly_cu_limit) AS weekly_limit,
           last(cu_actual ORDER BY week_start_date) FILTER (NOT is_forecast) AS latest_cu,
           min(week_start_date) FILTER (is_forecast AND cu_forecast >= capacity_weekly_cu_limit)
               AS saturation
    FROM fact_capacity_forecast GROUP BY sku
)
SELECT capacity_id, sku, slope AS growth_cu_per_week,
       100 * slope / nullif(mean_cu, 0) AS growth_pct_per_week,
       100 * (weekly_limit - latest_cu) / nullif(weekly_limit, 0) AS current_headroom_pct,
       weekly_limit // 7 AS capacity_daily_cu_limit, saturation AS projected_saturation_date,
       (saturation - last_actual_week) / 7 AS weeks_to_saturation, n_weeks AS n_weeks_history,
       r_squared, forecast_confidence,
       'Projection based on ' || n_weeks || ' week(s) of history' ||
           CASE WHEN n_weeks < 8 THEN ' — confidence increases as history accumulates.' ELSE '.' END
           AS confidence_caveat
FROM capacity_trend_fit JOIN outlook USING (sku) LEFT JOIN dim_capacity USING (sku)
