SELECT * FROM job_sightings
QUALIFY ingestion_ts = min(ingestion_ts) OVER (PARTITION BY job_id)
