SELECT date_trunc('hour', creation_time) AS hour_start, activity,
       count(DISTINCT event_id) AS event_count,
       count(DISTINCT event_id) FILTER (regexp_matches(result_status, '[Ff][Aa][Ii][Ll]'))
           AS failed_count
FROM typed_events WHERE creation_time IS NOT NULL
GROUP BY ALL
