SELECT dataset_id, refresh_id, start_time, count(DISTINCT event_id) AS prior_events,
       max(creation_time) AS last_event_time
FROM refresh_sightings
LEFT JOIN typed_events ON object_id = dataset_id
    AND creation_time >= start_time - INTERVAL 24 HOUR AND creation_time < start_time
WHERE start_time IS NOT NULL AND regexp_matches(status, '[Ff][Aa][Ii][Ll]')
GROUP BY ALL
