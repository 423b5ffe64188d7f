SELECT refresh_id, dataset_id AS item_id, start_time::DATE AS date_id, start_time, end_time,
       date_diff('second', date_trunc('second', start_time), date_trunc('second', end_time))
           AS duration_seconds,
       refresh_type, status, regexp_matches(status, '[Ff][Aa][Ii][Ll]') AS is_failure, error_json
FROM bronze_refresh_history
