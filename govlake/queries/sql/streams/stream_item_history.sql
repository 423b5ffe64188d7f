SELECT item_id, item_name, workspace_id, state, ingestion_ts, valid_from, valid_to, is_current
FROM bronze_items
