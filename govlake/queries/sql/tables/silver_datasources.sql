SELECT v.dataset_id, v.datasource_id, v.datasource_type, v.gateway_id, v.connection_details_json,
       i.item_name AS dataset_name, i.workspace_name,
       v.ingestion_ts, v.ingestion_date, v.valid_from, v.valid_to, v.is_current
FROM (
    SELECT * FROM bronze_datasources
    QUALIFY ingestion_ts = max(ingestion_ts)
        OVER (PARTITION BY dataset_id, datasource_id, valid_from)
) v
LEFT JOIN silver_items i ON i.item_id = v.dataset_id AND i.is_current
