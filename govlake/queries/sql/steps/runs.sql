-- Refreshes and job runs in one shape.
SELECT 'refresh' AS run_kind, refresh_id AS run_id, item_id, date_id, start_time, duration_seconds,
       coalesce(is_failure, false) AS failed,
       json_extract_string(CASE WHEN json_valid(error_json) THEN error_json END, '$.errorCode')
           AS error_code
FROM fact_refresh
UNION ALL
SELECT 'job', job_id, item_id, date_id, start_time, duration_seconds, coalesce(is_failure, false),
       failure_error_code
FROM fact_item_job_history
