SELECT workspace_id, workspace_name, workspace_type, capacity_id, state, is_trial_sku
FROM silver_workspaces WHERE is_current
