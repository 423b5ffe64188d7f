-- Each run with the capacity and SKU that hosted its item on the day it started.
SELECT r.*, w.capacity_id, c.sku
FROM runs r
LEFT JOIN silver_items i ON i.item_id = r.item_id
    AND i.valid_from <= r.date_id AND r.date_id < coalesce(i.valid_to, 'infinity')
LEFT JOIN silver_workspaces w ON w.workspace_id = i.workspace_id
    AND w.valid_from <= r.date_id AND r.date_id < coalesce(w.valid_to, 'infinity')
LEFT JOIN silver_capacities c ON c.capacity_id = w.capacity_id
    AND c.valid_from <= r.date_id AND r.date_id < coalesce(c.valid_to, 'infinity')
