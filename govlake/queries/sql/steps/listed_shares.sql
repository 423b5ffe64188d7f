-- Each principal of each good call once, with the right that fits the item's type.
SELECT item_id, record ->> 'identifier' AS principal_identifier,
       record ->> 'displayName' AS principal_display_name,
       record ->> 'principalType' AS principal_type, record ->> 'emailAddress' AS email_address,
       record ->> 'graphId' AS graph_id,
       CASE item_type WHEN 'SemanticModel' THEN record ->> 'datasetUserAccessRight'
                      WHEN 'Report' THEN record ->> 'reportUserAccessRight'
                      WHEN 'Dataflow' THEN record ->> 'dataflowUserAccessRight' END AS access_right,
       record ->> 'userType' AS user_type, ingestion_ts
FROM share_records
QUALIFY row_number() OVER (
    PARTITION BY item_id, principal_identifier, ingestion_ts ORDER BY place) = 1
