SELECT week_start_date, sum(cu_actual) AS cu_actual, sum(cu_forecast) AS cu_forecast,
       sum(cu_forecast_lower) AS cu_forecast_lower, sum(cu_forecast_upper) AS cu_forecast_upper,
       sum(capacity_weekly_cu_limit)::BIGINT AS capacity_weekly_cu_limit
FROM fact_capacity_forecast GROUP BY week_start_date
