-- The call whose answer stands for each call: itself, or the last good one of an unbroken series.
WITH numbered AS (
    SELECT item_id, status_code, timezone('UTC', ingestion_ts) AS ingestion_ts,
           dense_rank() OVER (ORDER BY ingestion_ts) AS n
    FROM share_lookups
), series AS (
    SELECT *, n - row_number() OVER (PARTITION BY item_id ORDER BY n) AS stretch FROM numbered
)
SELECT item_id, ingestion_ts,
       max(ingestion_ts) FILTER (status_code < 400)
           OVER (PARTITION BY item_id, stretch ORDER BY n) AS answered_at
FROM series
