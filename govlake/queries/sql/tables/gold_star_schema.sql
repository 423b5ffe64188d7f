SELECT 'dim_capacity' AS table_name, count(*) AS row_count FROM dim_capacity
UNION ALL SELECT 'dim_workspace', count(*) FROM dim_workspace
UNION ALL SELECT 'dim_item', count(*) FROM dim_item
UNION ALL SELECT 'dim_user', count(*) FROM dim_user
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_gateway', count(*) FROM dim_gateway
UNION ALL SELECT 'fact_activity', count(*) FROM fact_activity
UNION ALL SELECT 'fact_refresh', count(*) FROM fact_refresh
UNION ALL SELECT 'fact_item_job_history', count(*) FROM fact_item_job_history
UNION ALL SELECT 'fact_capacity_consumption', count(*) FROM fact_capacity_consumption
UNION ALL SELECT 'fact_capacity_utilization', count(*) FROM fact_capacity_utilization
UNION ALL SELECT 'fact_item_lifecycle', count(*) FROM fact_item_lifecycle
UNION ALL SELECT 'bridge_item_datasource', count(*) FROM bridge_item_datasource
UNION ALL SELECT 'bridge_workspace_access', count(*) FROM bridge_workspace_access
UNION ALL SELECT 'bridge_item_access', count(*) FROM bridge_item_access
