SELECT lower(item_id) AS item_id, artifact_kind, lower(workspace_id) AS workspace_id,
       premium_capacity_id, billing_type, sum_cu, sum_duration AS sum_duration_s, avg_duration_ms,
       percentile_duration_ms_50, percentile_duration_ms_90, count_operations,
       count_successful_operations, count_failure_operations, count_cancelled_operations,
       count_rejected_operations, count_inprogress_operations, count_invalid_operations,
       count_users, throttling_min, ingestion_ts, ingestion_ts::DATE AS ingestion_date
FROM (SELECT * REPLACE (timezone('UTC', ingestion_ts) AS ingestion_ts) FROM item_metrics)
QUALIFY ingestion_ts = min(ingestion_ts) OVER (PARTITION BY ingestion_date)
