SELECT * FROM bronze_item_metrics QUALIFY ingestion_date = max(ingestion_date) OVER ()
