-- Every data source that a good call lists.
SELECT dataset_id, timezone('UTC', ingestion_ts) AS ingestion_ts,
       unnest(listed) AS record, generate_subscripts(listed, 1) AS place
FROM (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.value[*]') AS listed
    FROM datasource_lookups
    WHERE status_code < 400
)
