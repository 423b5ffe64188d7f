SELECT v.item_id, v.workspace_id, v.item_name, v.item_type, v.state, v.description,
       w.workspace_name, w.capacity_name, w.is_trial_sku,
       v.ingestion_ts, v.ingestion_date, v.valid_from, v.valid_to, v.is_current
FROM (
    SELECT * FROM bronze_items
    QUALIFY ingestion_ts = max(ingestion_ts) OVER (PARTITION BY item_id, valid_from)
) v
LEFT JOIN silver_workspaces w ON w.workspace_id = v.workspace_id
    AND w.valid_from <= v.valid_from AND v.valid_from < coalesce(w.valid_to, 'infinity')
