SELECT item_id, item_name, item_type, workspace_id, state, description
FROM bronze_items WHERE is_current
