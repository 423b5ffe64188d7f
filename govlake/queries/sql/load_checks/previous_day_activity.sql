SELECT ingestion_ts, ingestion_date - 1 AS window_date, count(*) AS fetched,
       count(*) FILTER (creation_time::DATE = ingestion_date - 1) AS in_window,
       count(*) FILTER (creation_time < ingestion_date - 1) AS late,
       count(*) FILTER (creation_time >= ingestion_date) AS early,
       count(*) - count(creation_time) AS undated, count(DISTINCT event_id) AS distinct_events
FROM typed_events
GROUP BY ingestion_ts, ingestion_date
