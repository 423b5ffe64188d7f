SELECT j.* EXCLUDE (ingestion_ts), w.workspace_name
FROM distinct_jobs j
LEFT JOIN bronze_workspaces w ON w.workspace_id = j.workspace_id AND w.is_current
