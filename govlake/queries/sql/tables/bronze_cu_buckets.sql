SELECT sku, timezone('UTC', window_start_time) AS window_start_time,
       timezone('UTC', window_end_time) AS window_end_time,
       timezone('UTC', start_of_hour) AS start_of_hour,
       timezone('UTC', start_of_6min) AS start_of_6min,
       cus, interactive, background, interactive_preview, background_preview, base_capacity_units,
       autoscale_capacity_units, cu_limit, threshold, interactive_delay_pct,
       interactive_rejection_pct, background_rejection_pct, peak6min_interactive,
       peak6min_background, peak6min_interactive_preview, peak6min_background_preview,
       peak6min_interactive_delay_pct, peak6min_interactive_rejection_pct,
       peak6min_background_rejection_pct, timezone('UTC', b.ingestion_ts) AS ingestion_ts,
       timezone('UTC', b.ingestion_ts)::DATE AS ingestion_date
FROM cu_buckets b
QUALIFY b.ingestion_ts = min(b.ingestion_ts) OVER (PARTITION BY sku, b.window_start_time)
