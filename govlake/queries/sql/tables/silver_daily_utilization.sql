SELECT sku, window_start_time::DATE AS date_id, count(*) AS buckets_captured, sum(cus) AS sum_cu,
       avg(cus) AS avg_cu, max(cus) AS max_cu, avg(interactive) AS avg_interactive,
       avg(background) AS avg_background, max(interactive_delay_pct) AS max_interactive_delay_pct,
       max(interactive_rejection_pct) AS max_interactive_rejection_pct,
       max(background_rejection_pct) AS max_background_rejection_pct,
       first(base_capacity_units ORDER BY window_start_time) AS base_capacity_units
FROM bronze_cu_buckets
GROUP BY ALL
