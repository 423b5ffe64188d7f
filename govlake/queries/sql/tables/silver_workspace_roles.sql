SELECT v.workspace_id, v.principal_id, v.principal_display_name, v.principal_type,
       v.user_principal_name, v.group_type, v.role, w.workspace_name,
       v.ingestion_ts, v.ingestion_date, v.valid_from, v.valid_to, v.is_current
FROM (
    SELECT * FROM bronze_workspace_roles
    QUALIFY ingestion_ts = max(ingestion_ts)
        OVER (PARTITION BY workspace_id, principal_id, valid_from)
) v
LEFT JOIN bronze_workspaces w ON w.workspace_id = v.workspace_id AND w.is_current
