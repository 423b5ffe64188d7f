WITH versions AS (
    SELECT 'bronze_capacities' AS table_name, [capacity_id] AS entity, valid_from, valid_to
    FROM bronze_capacities
    UNION ALL
    SELECT 'bronze_workspaces', [workspace_id], valid_from, valid_to
    FROM bronze_workspaces
    UNION ALL
    SELECT 'bronze_items', [item_id], valid_from, valid_to
    FROM bronze_items
    UNION ALL
    SELECT 'bronze_gateways', [gateway_id], valid_from, valid_to
    FROM bronze_gateways
    UNION ALL
    SELECT 'bronze_datasources', [dataset_id, datasource_id], valid_from, valid_to
    FROM bronze_datasources
    UNION ALL
    SELECT 'bronze_workspace_roles', [workspace_id, principal_id], valid_from, valid_to
    FROM bronze_workspace_roles
    UNION ALL
    SELECT 'bronze_item_users', [item_id, principal_identifier], valid_from, valid_to
    FROM bronze_item_users
), names AS (
    SELECT unnest(['bronze_capacities', 'bronze_workspaces', 'bronze_items', 'bronze_gateways',
                   'bronze_datasources', 'bronze_workspace_roles', 'bronze_item_users'])
        AS table_name
)
SELECT table_name, count(entity) AS versions,
       count(entity) FILTER (valid_to IS NULL) AS current_rows, count(DISTINCT entity) AS entities,
       entities - count(DISTINCT entity) FILTER (valid_to IS NULL) AS retired_entities,
       count(*) FILTER (valid_to = valid_from) AS same_day_versions
FROM names LEFT JOIN versions USING (table_name)
GROUP BY table_name
