SELECT workspace_id, principal_id, principal_display_name, principal_type, user_principal_name,
       group_type, role
FROM bronze_workspace_roles WHERE is_current
