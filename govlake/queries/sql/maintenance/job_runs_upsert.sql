SELECT job_id, item_id, status, start_time, end_time, duration_seconds, is_failure,
       min(ingestion_ts) OVER (PARTITION BY job_id) AS first_seen_ts, ingestion_ts AS last_seen_ts
FROM job_sightings
QUALIFY row_number() OVER (
    PARTITION BY job_id
    ORDER BY ingestion_ts DESC, end_time DESC NULLS LAST, item_id, status NULLS FIRST,
             start_time NULLS FIRST) = 1
