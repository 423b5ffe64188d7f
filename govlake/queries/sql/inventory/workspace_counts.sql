SELECT workspace_type, state, is_trial_sku, count(*) AS workspaces FROM dim_workspace GROUP BY ALL
