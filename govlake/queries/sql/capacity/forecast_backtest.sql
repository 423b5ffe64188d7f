WITH points AS (
    SELECT sku, week_start_date, week_index AS x, coalesce(cu_actual, 0) AS y FROM weekly_usage
), training AS (
    SELECT p.sku, cut.x AS n, p.x, p.y, regr_slope(p.y, p.x) OVER fit AS slope,
           regr_intercept(p.y, p.x) OVER fit AS intercept
    FROM points cut JOIN points p ON p.sku = cut.sku AND p.x < cut.x
    WHERE cut.x >= 8
    WINDOW fit AS (PARTITION BY p.sku, cut.x)
), fits AS (
    SELECT sku, n, avg(slope) AS b, avg(intercept) AS a, stddev_samp(y - intercept - slope * x) AS s
    FROM training GROUP BY sku, n
)
SELECT sku, n AS train_weeks, week_start_date, x - n + 1 AS horizon, y AS cu_actual,
       greatest(0, a + b * x) AS cu_forecast,
       greatest(0, a + b * x - 1.96 * s) AS cu_forecast_lower,
       greatest(0, a + b * x + 1.96 * s) AS cu_forecast_upper,
       100 * (cu_forecast - y) / nullif(y, 0) AS error_pct
FROM fits JOIN points USING (sku) WHERE x >= n
