-- Every job run that a good call lists.
SELECT item_id, item_name, item_type, workspace_id, timezone('UTC', ingestion_ts) AS ingestion_ts,
       unnest(listed) AS record, generate_subscripts(listed, 1) AS place
FROM (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.value[*]') AS listed
    FROM job_lookups
    WHERE status_code < 400
)
