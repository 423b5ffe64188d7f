SELECT v.workspace_id, v.workspace_name, v.workspace_type, v.capacity_id, v.state,
       c.capacity_name, c.is_trial_sku,
       v.ingestion_ts, v.ingestion_date, v.valid_from, v.valid_to, v.is_current
FROM (
    SELECT * FROM bronze_workspaces
    QUALIFY ingestion_ts = max(ingestion_ts) OVER (PARTITION BY workspace_id, valid_from)
) v
LEFT JOIN silver_capacities c ON c.capacity_id = v.capacity_id
    AND c.valid_from <= v.valid_from AND v.valid_from < coalesce(c.valid_to, 'infinity')
