WITH due AS (
    SELECT 'roles' AS lookup, workspace_id AS parent_id FROM bronze_workspaces WHERE is_current
    UNION ALL SELECT 'datasources', item_id FROM dim_item WHERE item_type = 'SemanticModel'
    UNION ALL SELECT 'jobs', item_id FROM dim_item WHERE item_type IN ('Notebook', 'DataPipeline')
    UNION ALL SELECT 'shares', item_id FROM dim_item
              WHERE item_type IN ('SemanticModel', 'Report', 'Dataflow')
)
SELECT lookup, parent_id, ingestion_ts AS last_asked_ts, status_code AS last_status_code
FROM due LEFT JOIN lookup_calls USING (lookup, parent_id)
QUALIFY row_number() OVER (PARTITION BY lookup, parent_id ORDER BY ingestion_ts DESC) = 1
