SELECT item_name, item_type, workspace_name, count(*) AS total_refreshes,
       count(*) FILTER (is_failure) AS failed_refreshes,
       100 * (total_refreshes - failed_refreshes) / total_refreshes AS success_rate_pct,
       avg(duration_seconds) AS avg_duration_s
FROM fact_refresh LEFT JOIN dim_item USING (item_id) LEFT JOIN dim_workspace USING (workspace_id)
GROUP BY item_name, item_type, workspace_name
