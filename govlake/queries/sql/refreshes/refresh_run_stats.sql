SELECT item_name AS dataset_name, status, is_failure, count(*) AS runs,
       avg(duration_seconds) AS avg_duration_s
FROM fact_refresh LEFT JOIN dim_item USING (item_id) GROUP BY ALL
