SELECT * FROM silver_daily_utilization
