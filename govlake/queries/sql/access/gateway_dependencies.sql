SELECT coalesce(g.gateway_id, l.gateway_id) AS gateway_id, g.gateway_id IS NOT NULL AS is_listed,
       g.display_name, g.gateway_status, count(DISTINCT l.datasource_id) AS sources,
       count(DISTINCT l.item_id) AS datasets, count(DISTINCT i.workspace_id) AS workspaces
FROM dim_gateway g
FULL JOIN bridge_item_datasource l ON l.gateway_id = g.gateway_id
LEFT JOIN dim_item i ON i.item_id = l.item_id
WHERE coalesce(g.gateway_id, l.gateway_id) IS NOT NULL
GROUP BY ALL
