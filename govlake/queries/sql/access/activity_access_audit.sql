WITH placed AS (
    SELECT a.event_id, a.date_id, a.activity, a.user_id, a.item_id, i.workspace_id
    FROM fact_activity a
    JOIN silver_items i ON i.item_id = a.item_id
        AND i.valid_from <= a.date_id AND a.date_id < coalesce(i.valid_to, 'infinity')
    WHERE a.user_id IS NOT NULL
), met AS (
    SELECT event_id, 'workspace' AS origin, g.principal_type,
           lower(user_id) IN (lower(principal_id), lower(user_principal_name)) AS names_user
    FROM placed p JOIN silver_workspace_roles g ON g.workspace_id = p.workspace_id
        AND g.valid_from <= date_id AND date_id < coalesce(g.valid_to, 'infinity')
    UNION ALL
    SELECT event_id, 'direct', g.principal_type,
           lower(user_id) IN (lower(principal_identifier), lower(graph_id))
    FROM placed p JOIN silver_item_users g ON g.item_id = p.item_id
        AND g.valid_from <= date_id AND date_id < coalesce(g.valid_to, 'infinity')
)
SELECT event_id, date_id, activity, user_id, item_id, workspace_id,
       CASE WHEN bool_or(names_user AND origin = 'workspace') THEN 'workspace'
            WHEN bool_or(names_user) THEN 'direct'
            WHEN bool_or(principal_type IN ('Group', 'None')) THEN 'unverified'
            ELSE 'none' END AS basis
FROM placed LEFT JOIN met USING (event_id)
GROUP BY ALL
