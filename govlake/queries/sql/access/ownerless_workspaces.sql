WITH admin_roles AS (
    SELECT workspace_id, user_principal_name,
           (SELECT max(creation_time) FROM fact_activity
            WHERE lower(user_id) = lower(user_principal_name)) AS last_active
    FROM bridge_workspace_access WHERE role = 'Admin'
)
SELECT workspace_id, workspace_name, total_items, count(a.workspace_id) AS admins,
       count(user_principal_name) AS named_admins,
       (DATE '2025-04-13' - max(last_active)::DATE)::INT AS days_unattended,
       CASE WHEN admins = 0 THEN 'no admin' WHEN named_admins = 0 THEN 'no named admin'
            ELSE 'no active admin' END AS finding
FROM dim_workspace
JOIN (SELECT workspace_id, count(*) AS total_items FROM dim_item GROUP BY ALL) USING (workspace_id)
LEFT JOIN admin_roles a USING (workspace_id)
GROUP BY workspace_id, workspace_name, total_items
HAVING days_unattended IS NULL OR days_unattended > 45
