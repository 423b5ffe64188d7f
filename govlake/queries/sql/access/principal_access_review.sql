WITH RECURSIVE given AS (
    SELECT nullif(lower(principal_id), '') AS one, nullif(lower(user_principal_name), '') AS other,
           principal_type, NULL::VARCHAR AS user_type, workspace_id, role, NULL::VARCHAR AS item_id
    FROM bronze_workspace_roles WHERE is_current
    UNION ALL
    SELECT nullif(lower(graph_id), ''), nullif(lower(principal_identifier), ''),
           principal_type, user_type, NULL, NULL, item_id
    FROM bronze_item_users WHERE is_current
), ties AS (
    SELECT one, other FROM given UNION SELECT other, one FROM given
), chains(name, reached) AS (
    SELECT one, one FROM ties WHERE one IS NOT NULL
    UNION
    SELECT name, other FROM chains JOIN ties ON one = reached WHERE other IS NOT NULL
), named AS (
    SELECT name, min(reached) AS principal_key FROM chains GROUP BY name
), held AS (
    SELECT * FROM given JOIN named ON name = coalesce(one, other)
), opened AS (
    SELECT principal_key, i.item_id FROM held JOIN dim_item i USING (workspace_id)
    UNION
    SELECT principal_key, item_id FROM held JOIN dim_item USING (item_id)
)
SELECT principal_key,
       coalesce(bool_or(principal_type = 'Group'), false) AS is_group,
       coalesce(bool_or(user_type = 'Guest' OR contains(one, '#ext#') OR contains(other, '#ext#')),
                false) AS is_guest,
       count(DISTINCT workspace_id) AS workspaces,
       count(DISTINCT workspace_id) FILTER (role = 'Admin') AS admin_workspaces,
       count(DISTINCT item_id) AS shared_items,
       (SELECT count(*) FROM opened o WHERE o.principal_key = h.principal_key) AS reachable_items,
       (SELECT max(creation_time) FROM fact_activity JOIN named n ON n.name = lower(user_id)
        WHERE n.principal_key = h.principal_key) AS last_active
FROM held h
GROUP BY principal_key
