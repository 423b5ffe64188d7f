SELECT window_start_time::DATE AS date_id, count(*) AS buckets, sum(cus) AS total_cu
FROM bronze_cu_buckets GROUP BY ALL
