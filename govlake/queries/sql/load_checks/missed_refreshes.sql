WITH last_polls AS (
    SELECT dataset_id AS item_id, timezone('UTC', ingestion_ts) AS polled_at,
           TRY_CAST(trunc(refresh_count) AS BIGINT) AS reported_refreshes,
           TRY_CAST(trunc(refresh_failures) AS BIGINT) AS reported_failures
    FROM refresh_polls QUALIFY ingestion_ts = max(ingestion_ts) OVER (PARTITION BY dataset_id)
)
SELECT p.item_id, polled_at, reported_refreshes, reported_failures,
       count(r.refresh_id) AS stored_refreshes, count(*) FILTER (r.is_failure) AS stored_failures,
       greatest(reported_refreshes - stored_refreshes, 0) AS missed_refreshes
FROM last_polls p
LEFT JOIN fact_refresh r
    ON r.item_id = p.item_id AND r.start_time BETWEEN polled_at - INTERVAL 7 DAYS AND polled_at
WHERE reported_refreshes IS NOT NULL
GROUP BY p.item_id, polled_at, reported_refreshes, reported_failures
