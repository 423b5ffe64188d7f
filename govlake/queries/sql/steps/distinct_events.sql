SELECT *, regexp_matches(result_status, '[Ff][Aa][Ii][Ll]') AS is_failure
FROM loaded_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_ts) = 1
