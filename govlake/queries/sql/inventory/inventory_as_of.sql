SELECT i.item_id, i.item_name, i.item_type, i.state, i.workspace_id, i.valid_from,
       w.workspace_name, w.capacity_id, c.capacity_name, c.sku, c.is_trial_sku
FROM silver_items i
LEFT JOIN silver_workspaces w ON w.workspace_id = i.workspace_id
    AND w.valid_from <= DATE '2025-02-18' AND DATE '2025-02-18' < coalesce(w.valid_to, 'infinity')
LEFT JOIN silver_capacities c ON c.capacity_id = w.capacity_id
    AND c.valid_from <= DATE '2025-02-18' AND DATE '2025-02-18' < coalesce(c.valid_to, 'infinity')
WHERE i.valid_from <= DATE '2025-02-18' AND DATE '2025-02-18' < coalesce(i.valid_to, 'infinity')
