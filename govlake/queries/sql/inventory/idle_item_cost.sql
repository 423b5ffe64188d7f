SELECT item_id, item_name, item_type, workspace_id, lifecycle_status, days_since_last_seen,
       latest_cu,
       100 * latest_cu / (SELECT nullif(sum(sum_cu), 0) FROM latest_metrics) AS share_pct
FROM (SELECT item_id, sum(sum_cu) AS latest_cu FROM latest_metrics GROUP BY item_id)
JOIN fact_item_lifecycle USING (item_id) JOIN dim_item USING (item_id)
WHERE lifecycle_status != 'Active' AND latest_cu > 0
