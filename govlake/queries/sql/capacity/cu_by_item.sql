SELECT item_name, sum(sum_cu) AS total_cu_item_trend
FROM bronze_item_metrics LEFT JOIN dim_item USING (item_id) GROUP BY item_name
