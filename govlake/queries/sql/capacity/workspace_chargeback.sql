SELECT coalesce(i.workspace_id, m.workspace_id) AS workspace_id, w.workspace_name,
       count(DISTINCT m.item_id) AS metered_items,
       sum(m.sum_cu) AS latest_cu,
       100 * latest_cu / nullif(sum(latest_cu) OVER (), 0) AS share_pct,
       7776 * latest_cu / nullif(sum(latest_cu) OVER (), 0) AS charge_usd
FROM latest_metrics m
LEFT JOIN dim_item i ON i.item_id = m.item_id
LEFT JOIN dim_workspace w ON w.workspace_id = coalesce(i.workspace_id, m.workspace_id)
GROUP BY 1, 2
