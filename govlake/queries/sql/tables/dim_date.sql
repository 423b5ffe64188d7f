WITH observed AS (
    SELECT date_id FROM fact_activity
    UNION SELECT date_id FROM fact_refresh
    UNION SELECT date_id FROM fact_item_job_history
    UNION SELECT date_id FROM silver_daily_utilization
    UNION SELECT ingestion_date FROM bronze_item_metrics
), days AS (
    SELECT unnest(generate_series(first_day, last_day + 30, INTERVAL 1 DAY))::DATE AS date_id
    FROM (SELECT coalesce(min(date_id), DATE '2025-04-13') AS first_day,
                 coalesce(max(date_id), DATE '2025-04-13') AS last_day
          FROM observed)
)
SELECT date_id, year(date_id)::INT AS year, month(date_id)::INT AS month,
       monthname(date_id) AS month_name, day(date_id)::INT AS day, dayname(date_id) AS day_name,
       strftime(date_id, '%Y-%m') AS year_month, isodow(date_id) > 5 AS is_weekend
FROM days
