WITH stored AS (
    SELECT 'bronze_items' AS table_name, ingestion_ts FROM bronze_items
    UNION ALL SELECT 'bronze_activity_events', ingestion_ts FROM loaded_events
    UNION ALL SELECT 'bronze_refresh_history', ingestion_ts FROM bronze_refresh_history
    UNION ALL SELECT 'bronze_cu_buckets', ingestion_ts FROM bronze_cu_buckets
    UNION ALL SELECT unnest(['bronze_items', 'bronze_activity_events', 'bronze_refresh_history',
                             'bronze_cu_buckets']), NULL
)
SELECT table_name, count(*) FILTER (ingestion_ts < TIMESTAMP '2025-04-08 12:00') AS rows_before,
       count(ingestion_ts) AS rows_after, count(ingestion_ts) AS rows_after_replay
FROM stored GROUP BY table_name
