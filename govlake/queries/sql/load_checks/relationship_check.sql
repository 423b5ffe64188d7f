SELECT relationship, dimension, row_count, row_count - keyed AS without_key,
       keyed - found AS unmatched
FROM (
    SELECT 'dim_item.workspace_id', 'dim_workspace', count(*), count(workspace_id),
           count(*) FILTER (workspace_id IN (SELECT workspace_id FROM dim_workspace))
    FROM dim_item
    UNION ALL
    SELECT 'dim_workspace.capacity_id', 'dim_capacity', count(*), count(capacity_id),
           count(*) FILTER (capacity_id IN (SELECT capacity_id FROM dim_capacity))
    FROM dim_workspace
    UNION ALL
    SELECT 'fact_activity.item_id', 'dim_item', count(*), count(item_id),
           count(*) FILTER (item_id IN (SELECT item_id FROM dim_item))
    FROM fact_activity
    UNION ALL
    SELECT 'fact_activity.user_id', 'dim_user', count(*), count(user_id),
           count(*) FILTER (user_id IN (SELECT user_key FROM dim_user))
    FROM fact_activity
    UNION ALL
    SELECT 'fact_activity.date_id', 'dim_date', count(*), count(date_id),
           count(*) FILTER (date_id IN (SELECT date_id FROM dim_date))
    FROM fact_activity
    UNION ALL
    SELECT 'fact_activity.workspace_id', 'dim_workspace', count(*), count(workspace_id),
           count(*) FILTER (workspace_id IN (SELECT workspace_id FROM dim_workspace))
    FROM fact_activity
    UNION ALL
    SELECT 'fact_refresh.item_id', 'dim_item', count(*), count(item_id),
           count(*) FILTER (item_id IN (SELECT item_id FROM dim_item))
    FROM fact_refresh
    UNION ALL
    SELECT 'fact_refresh.date_id', 'dim_date', count(*), count(date_id),
           count(*) FILTER (date_id IN (SELECT date_id FROM dim_date))
    FROM fact_refresh
    UNION ALL
    SELECT 'fact_item_lifecycle.item_id', 'dim_item', count(*), count(item_id),
           count(*) FILTER (item_id IN (SELECT item_id FROM dim_item))
    FROM fact_item_lifecycle
    UNION ALL
    SELECT 'fact_capacity_consumption.item_id', 'dim_item', count(*), count(item_id),
           count(*) FILTER (item_id IN (SELECT item_id FROM dim_item))
    FROM fact_capacity_consumption
    UNION ALL
    SELECT 'fact_capacity_consumption.date_id', 'dim_date', count(*), count(date_id),
           count(*) FILTER (date_id IN (SELECT date_id FROM dim_date))
    FROM fact_capacity_consumption
    UNION ALL
    SELECT 'fact_capacity_consumption.workspace_id', 'dim_workspace', count(*), count(workspace_id),
           count(*) FILTER (workspace_id IN (SELECT workspace_id FROM dim_workspace))
    FROM fact_capacity_consumption
    UNION ALL
    SELECT 'fact_capacity_utilization.date_id', 'dim_date', count(*), count(date_id),
           count(*) FILTER (date_id IN (SELECT date_id FROM dim_date))
    FROM fact_capacity_utilization
    UNION ALL
    SELECT 'fact_capacity_utilization.sku', 'dim_capacity', count(*), count(sku),
           count(*) FILTER (sku IN (SELECT sku FROM dim_capacity))
    FROM fact_capacity_utilization
    UNION ALL
    SELECT 'fact_capacity_forecast.week_start_date', 'dim_date', count(*), count(week_start_date),
           count(*) FILTER (week_start_date IN (SELECT date_id FROM dim_date))
    FROM fact_capacity_forecast
    UNION ALL
    SELECT 'fact_capacity_forecast.sku', 'dim_capacity', count(*), count(sku),
           count(*) FILTER (sku IN (SELECT sku FROM dim_capacity))
    FROM fact_capacity_forecast
    UNION ALL
    SELECT 'capacity_planning_summary.capacity_id', 'dim_capacity', count(*), count(capacity_id),
           count(*) FILTER (capacity_id IN (SELECT capacity_id FROM dim_capacity))
    FROM capacity_planning_summary
) counts(relationship, dimension, row_count, keyed, found)
