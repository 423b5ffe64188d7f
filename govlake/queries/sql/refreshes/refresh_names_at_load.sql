SELECT r.refresh_id, r.dataset_id, r.ingestion_date, v.item_name AS dataset_name, v.workspace_name,
       i.item_name AS current_name, v.item_name IS DISTINCT FROM i.item_name AS name_differs
FROM bronze_refresh_history r
LEFT JOIN silver_items v ON v.item_id = r.dataset_id
    AND v.valid_from <= r.ingestion_date AND r.ingestion_date < coalesce(v.valid_to, 'infinity')
LEFT JOIN dim_item i ON i.item_id = r.dataset_id
