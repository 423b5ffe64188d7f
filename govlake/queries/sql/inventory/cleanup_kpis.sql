SELECT grouping(workspace_id) = 1 AS is_total, workspace_id, count(*) AS tracked_items,
       count(*) FILTER (lifecycle_status = 'Active') AS active_items,
       count(*) FILTER (lifecycle_status = 'Inactive') AS inactive_items,
       count(*) FILTER (lifecycle_status = 'Cleanup Candidate') AS cleanup_candidates,
       count(*) FILTER (lifecycle_status = 'No Activity Recorded') AS no_signal_items
FROM fact_item_lifecycle JOIN dim_item USING (item_id)
GROUP BY ROLLUP (workspace_id)
