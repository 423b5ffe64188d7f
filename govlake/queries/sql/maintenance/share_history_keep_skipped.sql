-- The sharing history when each failed call repeats the answer before it.
WITH snapshots AS (
    SELECT ingestion_ts, row_number() OVER (ORDER BY ingestion_ts) AS n
    FROM (SELECT DISTINCT timezone('UTC', ingestion_ts) AS ingestion_ts FROM share_lookups)
), listed AS (
    SELECT c.item_id, s.principal_identifier, s.access_right, c.ingestion_ts
    FROM answering_share_calls c
    JOIN listed_shares s ON s.item_id = c.item_id AND s.ingestion_ts = c.answered_at
), stretches AS (
    SELECT *, to_json([item_id, principal_identifier, access_right]) AS tracked,
           n - row_number() OVER (PARTITION BY tracked ORDER BY n) AS stretch
    FROM listed JOIN snapshots USING (ingestion_ts)
), versions AS (
    SELECT * EXCLUDE (n, tracked, stretch), max(n) OVER same + 1 AS closing
    FROM stretches
    WINDOW same AS (PARTITION BY tracked, stretch)
    QUALIFY n = min(n) OVER same
)
SELECT v.* EXCLUDE (closing),
       v.ingestion_ts::DATE AS valid_from, s.ingestion_ts::DATE AS valid_to,
       s.n IS NULL AS is_current
FROM versions v LEFT JOIN snapshots s ON s.n = v.closing
