-- The job runs of all fetches, typed.
SELECT record ->> 'id' AS job_id, item_id, item_name, item_type, workspace_id,
       record ->> 'jobType' AS job_type, record ->> 'invokeType' AS invoke_type,
       record ->> 'status' AS status, record ->> '$.failureReason.errorCode' AS failure_error_code,
       record ->> '$.failureReason.message' AS failure_message,
       TRY_CAST(record ->> '$.failureReason.isRetriable' AS BOOLEAN) AS failure_is_retriable,
       record ->> 'rootActivityId' AS root_activity_id,
       times[1] AS start_time, times[2] AS end_time,
       date_diff('second', date_trunc('second', times[1]), date_trunc('second', times[2]))
           AS duration_seconds,
       status = 'Failed' AS is_failure, ingestion_ts, ingestion_ts::DATE AS ingestion_date
FROM (
    SELECT *,
        list_transform([record ->> 'startTimeUtc', record ->> 'endTimeUtc'], lambda t: CASE
            WHEN regexp_full_match(trim(t, ' '),
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN timezone('UTC', TRY_CAST(
                regexp_replace(trim(t, ' '), '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ))
        END) AS times
    FROM job_records
)
WHERE job_id IS NOT NULL
