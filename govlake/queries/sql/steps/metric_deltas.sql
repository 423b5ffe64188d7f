SELECT *, sum_cu - lag(sum_cu) OVER (
    PARTITION BY item_id
    ORDER BY ingestion_date, billing_type NULLS FIRST, sum_cu NULLS FIRST, workspace_id NULLS FIRST,
             artifact_kind NULLS FIRST, sum_duration_s NULLS FIRST, count_operations NULLS FIRST,
             premium_capacity_id NULLS FIRST, avg_duration_ms NULLS FIRST,
             percentile_duration_ms_50 NULLS FIRST, percentile_duration_ms_90 NULLS FIRST,
             count_successful_operations NULLS FIRST, count_failure_operations NULLS FIRST,
             count_cancelled_operations NULLS FIRST, count_rejected_operations NULLS FIRST,
             count_inprogress_operations NULLS FIRST, count_invalid_operations NULLS FIRST,
             count_users NULLS FIRST) AS delta_cu
FROM bronze_item_metrics
