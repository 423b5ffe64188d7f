SELECT sku, date_trunc('week', date_id)::DATE AS week_start_date,
       (row_number() OVER (PARTITION BY sku ORDER BY week_start_date) - 1)::INT AS week_index,
       sum(sum_cu) AS cu_actual, max(base_capacity_units) AS base_capacity_units,
       count(*) AS days_captured, sum(d.buckets_captured)::BIGINT AS buckets_captured,
       100 * sum(d.buckets_captured) / 20160 AS coverage_pct
FROM silver_daily_utilization d
GROUP BY sku, week_start_date
