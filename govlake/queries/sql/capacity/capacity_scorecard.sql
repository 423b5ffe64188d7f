WITH homes AS (
    SELECT workspace_id, c.capacity_id
    FROM dim_workspace w LEFT JOIN dim_capacity c ON c.capacity_id = w.capacity_id
), facts AS (
    SELECT item_id, 'item' AS kind FROM dim_item
    UNION ALL BY NAME SELECT item_id, 'refresh' AS kind, is_failure AS failed FROM fact_refresh
    UNION ALL BY NAME SELECT item_id, 'event' AS kind FROM fact_activity
    UNION ALL BY NAME SELECT item_id, sum_cu FROM latest_metrics
), placed AS (
    SELECT capacity_id, kind, failed, sum_cu
    FROM facts LEFT JOIN dim_item USING (item_id) LEFT JOIN homes USING (workspace_id)
    UNION ALL BY NAME SELECT capacity_id, 'workspace' AS kind FROM homes
    UNION ALL BY NAME SELECT capacity_id FROM dim_capacity
    UNION ALL BY NAME SELECT NULL AS capacity_id
)
SELECT capacity_id, capacity_name, is_trial_sku, count(*) FILTER (kind = 'workspace') AS workspaces,
       count(*) FILTER (kind = 'item') AS total_items,
       count(*) FILTER (kind = 'refresh') AS total_refreshes,
       count(*) FILTER (failed) AS failed_refreshes,
       count(*) FILTER (kind = 'event') AS activity_events, sum(sum_cu) AS latest_cu
FROM placed LEFT JOIN dim_capacity USING (capacity_id)
GROUP BY ALL
