SELECT * FROM refresh_sightings
QUALIFY ingestion_ts = min(ingestion_ts) OVER (PARTITION BY refresh_id)
