SELECT v.item_id, v.principal_identifier, v.principal_display_name, v.principal_type,
       v.email_address, v.graph_id, v.access_right, v.user_type, i.item_name, i.workspace_name,
       v.ingestion_ts, v.ingestion_date, v.valid_from, v.valid_to, v.is_current
FROM (
    SELECT * FROM bronze_item_users
    QUALIFY ingestion_ts = max(ingestion_ts)
        OVER (PARTITION BY item_id, principal_identifier, valid_from)
) v
LEFT JOIN silver_items i ON i.item_id = v.item_id AND i.is_current
