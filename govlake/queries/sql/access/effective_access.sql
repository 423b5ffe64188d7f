SELECT item_id, workspace_id, 'workspace' AS origin, principal_id, NULL AS principal_identifier,
       principal_display_name, principal_type, role AS access_level
FROM dim_item JOIN bridge_workspace_access USING (workspace_id)
UNION ALL
SELECT item_id, workspace_id, 'direct', NULL, principal_identifier, principal_display_name,
       principal_type, access_right
FROM dim_item JOIN bridge_item_access USING (item_id)
