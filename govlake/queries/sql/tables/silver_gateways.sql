SELECT * FROM bronze_gateways
QUALIFY ingestion_ts = max(ingestion_ts) OVER (PARTITION BY gateway_id, valid_from)
