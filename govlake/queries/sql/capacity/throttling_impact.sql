SELECT sku,
       greatest(max_interactive_delay_pct, max_interactive_rejection_pct,
                max_background_rejection_pct) > 100 AS was_throttled,
       count(DISTINCT date_id) AS days, count(*) AS runs, count(*) FILTER (failed) AS failures,
       100 * avg(failed::INT) AS failure_rate_pct, avg(duration_seconds) AS avg_duration_s
FROM placed_runs LEFT JOIN silver_daily_utilization USING (sku, date_id)
GROUP BY sku, was_throttled
