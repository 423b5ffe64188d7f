SELECT r.dataset_id, r.refresh_id, r.refresh_type, r.start_time, r.end_time, r.status, r.error_json,
       r.ingestion_date, i.item_name AS dataset_name, i.workspace_name, f.duration_seconds,
       f.is_failure
FROM bronze_refresh_history r
JOIN fact_refresh f ON f.refresh_id = r.refresh_id AND f.item_id = r.dataset_id
LEFT JOIN silver_items i ON i.item_id = r.dataset_id AND i.is_current
