SELECT item_id, workspace_id, 'workspace' AS origin, principal_id, NULL AS principal_identifier,
       principal_display_name, principal_type, role AS access_level
FROM inventory_as_of JOIN silver_workspace_roles g USING (workspace_id)
WHERE g.valid_from <= DATE '2025-02-18' AND DATE '2025-02-18' < coalesce(g.valid_to, 'infinity')
UNION ALL
SELECT item_id, workspace_id, 'direct', NULL, principal_identifier, principal_display_name,
       principal_type, access_right
FROM inventory_as_of JOIN silver_item_users g USING (item_id)
WHERE g.valid_from <= DATE '2025-02-18' AND DATE '2025-02-18' < coalesce(g.valid_to, 'infinity')
