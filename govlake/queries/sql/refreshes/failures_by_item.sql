SELECT item_name, count(*) AS failed_refreshes
FROM fact_refresh LEFT JOIN dim_item USING (item_id)
WHERE is_failure GROUP BY item_name
