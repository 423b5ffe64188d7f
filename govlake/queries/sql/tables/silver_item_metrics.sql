SELECT m.item_id, m.ingestion_date, m.billing_type, m.sum_cu, m.workspace_id, m.artifact_kind,
       m.sum_duration_s, m.count_operations, m.delta_cu, i.item_name, i.workspace_name
FROM metric_deltas m
LEFT JOIN silver_items i ON i.item_id = m.item_id AND i.is_current
