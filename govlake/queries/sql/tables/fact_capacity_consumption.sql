SELECT item_id, workspace_id, ingestion_date AS date_id, artifact_kind, billing_type, sum_cu,
       sum_duration_s, delta_cu, count_operations, count_successful_operations,
       count_failure_operations, count_cancelled_operations, count_rejected_operations, count_users
FROM metric_deltas
