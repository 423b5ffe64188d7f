SELECT ingestion_date, activity, regexp_matches(result_status, '[Ff][Aa][Ii][Ll]') AS is_failure,
       count(*) AS rows_loaded,
       count(DISTINCT event_id) FILTER (ingestion_date = first_date) AS new_events
FROM (SELECT *, min(ingestion_date) OVER (PARTITION BY event_id) AS first_date FROM loaded_events)
GROUP BY ALL
