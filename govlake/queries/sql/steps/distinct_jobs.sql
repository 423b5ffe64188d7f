SELECT * FROM bronze_job_history
QUALIFY row_number() OVER (
    PARTITION BY job_id
    ORDER BY end_time DESC NULLS LAST, item_id, item_name NULLS FIRST, item_type,
             workspace_id NULLS FIRST, job_type NULLS FIRST, invoke_type NULLS FIRST,
             status NULLS FIRST, failure_error_code NULLS FIRST, failure_message NULLS FIRST,
             failure_is_retriable NULLS FIRST, root_activity_id NULLS FIRST,
             start_time NULLS FIRST) = 1
