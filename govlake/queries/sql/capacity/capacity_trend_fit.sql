WITH points AS (
    SELECT sku, week_start_date, week_index AS x, coalesce(cu_actual, 0) AS y FROM weekly_usage
), lines AS (
    SELECT sku, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points GROUP BY sku HAVING count(*) > 1
)
SELECT sku, count(*) AS n_weeks, max(week_start_date) AS last_actual_week, avg(y) AS mean_cu,
       slope, intercept,
       CASE WHEN round(max(y) - min(y), 7) > 0 THEN regr_r2(y, x) END AS r_squared,
       CASE WHEN n_weeks < 3 THEN 0 ELSE stddev_samp(y - intercept - slope * x) END AS residual_std,
       CASE WHEN n_weeks < 8 THEN 'Low' WHEN r_squared >= 0.5 THEN 'High' ELSE 'Medium' END
           AS forecast_confidence
FROM points LEFT JOIN lines USING (sku)
GROUP BY sku, slope, intercept
