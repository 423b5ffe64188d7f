SELECT coalesce(nullif(regexp_extract(table_name, '^(bronze|silver)'), ''), 'gold') AS layer, *
FROM (
    SELECT * FROM gold_star_schema
    UNION ALL SELECT 'bronze_capacities', count(*) FROM bronze_capacities
    UNION ALL SELECT 'bronze_workspaces', count(*) FROM bronze_workspaces
    UNION ALL SELECT 'bronze_items', count(*) FROM bronze_items
    UNION ALL SELECT 'bronze_gateways', count(*) FROM bronze_gateways
    UNION ALL SELECT 'bronze_datasources', count(*) FROM bronze_datasources
    UNION ALL SELECT 'bronze_workspace_roles', count(*) FROM bronze_workspace_roles
    UNION ALL SELECT 'bronze_item_users', count(*) FROM bronze_item_users
    UNION ALL SELECT 'bronze_activity_events', count(*) FROM loaded_events
    UNION ALL SELECT 'bronze_refresh_history', count(*) FROM bronze_refresh_history
    UNION ALL SELECT 'bronze_job_history', count(*) FROM bronze_job_history
    UNION ALL SELECT 'bronze_item_metrics', count(*) FROM bronze_item_metrics
    UNION ALL SELECT 'bronze_cu_buckets', count(*) FROM bronze_cu_buckets
    UNION ALL SELECT 'silver_capacities', count(*) FROM silver_capacities
    UNION ALL SELECT 'silver_workspaces', count(*) FROM silver_workspaces
    UNION ALL SELECT 'silver_items', count(*) FROM silver_items
    UNION ALL SELECT 'silver_gateways', count(*) FROM silver_gateways
    UNION ALL SELECT 'silver_datasources', count(*) FROM silver_datasources
    UNION ALL SELECT 'silver_workspace_roles', count(*) FROM silver_workspace_roles
    UNION ALL SELECT 'silver_item_users', count(*) FROM silver_item_users
    UNION ALL SELECT 'silver_activity_events', count(*) FROM silver_activity_events
    UNION ALL SELECT 'silver_refresh_history', count(*) FROM silver_refresh_history
    UNION ALL SELECT 'silver_job_history', count(*) FROM silver_job_history
    UNION ALL SELECT 'silver_item_metrics', count(*) FROM silver_item_metrics
    UNION ALL SELECT 'silver_daily_utilization', count(*) FROM silver_daily_utilization
    UNION ALL SELECT 'fact_capacity_forecast', count(*) FROM fact_capacity_forecast
    UNION ALL SELECT 'capacity_planning_summary', count(*) FROM capacity_planning_summary
)
