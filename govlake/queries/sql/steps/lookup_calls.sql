SELECT * REPLACE (timezone('UTC', ingestion_ts) AS ingestion_ts)
FROM (
    SELECT 'datasources' AS lookup, dataset_id AS parent_id, ingestion_ts, status_code, body
    FROM datasource_lookups
    UNION ALL SELECT 'roles', workspace_id, ingestion_ts, status_code, body FROM role_lookups
    UNION ALL SELECT 'shares', item_id, ingestion_ts, status_code, body FROM share_lookups
    UNION ALL SELECT 'jobs', item_id, ingestion_ts, status_code, body FROM job_lookups
)
