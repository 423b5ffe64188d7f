SELECT sku, date_id, buckets_captured, sum_cu, avg_cu, max_cu, max_interactive_delay_pct
FROM silver_daily_utilization
