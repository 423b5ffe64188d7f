-- A version is a stretch of consecutive snapshots with the same tracked values.
WITH snapshots AS (
    SELECT ingestion_ts, row_number() OVER (ORDER BY ingestion_ts) AS n
    FROM (SELECT DISTINCT timezone('UTC', ingestion_ts) AS ingestion_ts FROM capacity_scans)
), listed AS (
    SELECT capacity_id, display_name, sku, region, state,
           timezone('UTC', ingestion_ts) AS ingestion_ts
    FROM capacity_scans
), stretches AS (
    SELECT *, to_json([capacity_id, display_name, sku, region, state]) AS tracked,
           n - row_number() OVER (PARTITION BY tracked ORDER BY n) AS stretch
    FROM listed JOIN snapshots USING (ingestion_ts)
), versions AS (
    SELECT * EXCLUDE (n, tracked, stretch), max(n) OVER same + 1 AS closing
    FROM stretches
    WINDOW same AS (PARTITION BY tracked, stretch)
    QUALIFY n = min(n) OVER same
)
SELECT v.* EXCLUDE (closing), v.ingestion_ts::DATE AS ingestion_date,
       v.ingestion_ts::DATE AS valid_from, s.ingestion_ts::DATE AS valid_to,
       s.n IS NULL AS is_current
FROM versions v LEFT JOIN snapshots s ON s.n = v.closing
