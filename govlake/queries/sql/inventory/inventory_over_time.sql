WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date_id
    FROM (SELECT timezone('UTC', ingestion_ts)::DATE AS day FROM item_scans)
)
SELECT date_id, item_type, count(*) AS total_items,
       count(*) FILTER (state = 'Active') AS active_items,
       count(DISTINCT workspace_id) AS workspaces
FROM days
JOIN silver_items v ON v.valid_from <= date_id AND date_id < coalesce(v.valid_to, 'infinity')
GROUP BY ALL
