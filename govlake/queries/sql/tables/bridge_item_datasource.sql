SELECT dataset_id AS item_id, datasource_id, datasource_type, gateway_id, connection_details_json
FROM bronze_datasources WHERE is_current
