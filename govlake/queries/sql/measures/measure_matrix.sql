WITH labelled AS (
    SELECT item_id, region, item_type
    FROM dim_item LEFT JOIN dim_workspace USING (workspace_id) LEFT JOIN dim_capacity USING (capacity_id)
), facts AS (
    SELECT * FROM (
        SELECT 'item' AS fact, item_id FROM dim_item
        UNION ALL BY NAME SELECT 'event' AS fact, item_id, date_id, user_id FROM fact_activity
        UNION ALL BY NAME SELECT 'refresh' AS fact, item_id, date_id FROM fact_refresh
        UNION ALL BY NAME SELECT item_id, date_id, sum_cu AS item_cu FROM fact_capacity_consumption
        UNION ALL BY NAME SELECT date_id, sum_cu AS sku_cu FROM fact_capacity_utilization
    ) LEFT JOIN labelled USING (item_id) LEFT JOIN dim_date USING (date_id)
), totals AS (
    SELECT [(grouping(region) = 0)::VARCHAR, region] AS r,
           [(grouping(item_type) = 0)::VARCHAR, item_type] AS t,
           [(grouping(year_month) = 0)::VARCHAR, year_month] AS m,
           count(*) FILTER (fact = 'item') AS n_items,
           count(DISTINCT [user_id]) FILTER (fact = 'event') AS n_users,
           count(*) FILTER (fact = 'refresh') AS n_refreshes,
           sum(item_cu) AS item_cu, sum(sku_cu) AS sku_cu
    FROM facts
    GROUP BY CUBE (region, item_type, year_month)
), grid AS (
    SELECT *, [by_region::VARCHAR, region] AS r, [by_item_type::VARCHAR, item_type] AS t,
           [by_month::VARCHAR, year_month] AS m, ['false', NULL] AS unused
    FROM (SELECT true, region FROM dim_capacity UNION VALUES (true, NULL), (false, NULL))
             a(by_region, region),
         (SELECT true, item_type FROM dim_item UNION VALUES (true, NULL), (false, NULL))
             b(by_item_type, item_type),
         (SELECT true, year_month FROM dim_date UNION VALUES (true, NULL), (false, NULL))
             c(by_month, year_month)
)
SELECT by_region, by_item_type, by_month, region, item_type, year_month,
       coalesce(undated.n_items, 0) AS total_items,
       coalesce(own.n_users, 0) AS distinct_publishers,
       coalesce(undated.n_refreshes, 0) AS total_refreshes,
       coalesce(own.n_refreshes, 0) AS refreshes_by_date,
       undated.item_cu AS total_cu_item_trend, own.item_cu AS total_cu_item_by_date,
       monthly.sku_cu AS total_cu
FROM grid g
LEFT JOIN totals own ON to_json([own.r, own.t, own.m]) = to_json([g.r, g.t, g.m])
LEFT JOIN totals undated ON to_json([undated.r, undated.t, undated.m]) = to_json([g.r, g.t, unused])
LEFT JOIN totals monthly
    ON to_json([monthly.r, monthly.t, monthly.m]) = to_json([unused, unused, g.m])
