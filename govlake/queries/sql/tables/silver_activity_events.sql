SELECT e.* EXCLUDE (is_failure), i.item_type, i.workspace_name, e.is_failure
FROM distinct_events e
LEFT JOIN silver_items i ON i.item_id = e.object_id AND i.is_current
