SELECT job_id, item_id, workspace_id, start_time::DATE AS date_id, start_time, end_time,
       duration_seconds, job_type, invoke_type, status, is_failure, failure_error_code,
       failure_message
FROM distinct_jobs
