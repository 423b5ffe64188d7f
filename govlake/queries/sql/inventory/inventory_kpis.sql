SELECT grouping(workspace_id) = 1 AS is_total, workspace_id, count(*) AS total_items,
       count(*) FILTER (item_type IN ('Notebook', 'DataPipeline')) AS compute_items,
       count(*) FILTER (item_type IN ('Lakehouse', 'SQLEndpoint', 'Warehouse', 'SQLDatabase'))
           AS data_items,
       count(*) FILTER (item_type IN ('Report', 'SemanticModel', 'App')) AS presentation_items
FROM dim_item GROUP BY ROLLUP (workspace_id)
