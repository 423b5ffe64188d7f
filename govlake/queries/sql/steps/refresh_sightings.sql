-- The refresh that each poll shows, typed.
SELECT dataset_id, last_refresh.request_id AS refresh_id, last_refresh.refresh_type AS refresh_type,
       times[1] AS start_time, times[2] AS end_time, last_refresh.status AS status,
       nullif(last_refresh.service_exception_json, '') AS error_json,
       TRY_CAST(trunc(refresh_count) AS BIGINT) AS refresh_count_7d,
       TRY_CAST(trunc(refresh_failures) AS BIGINT) AS refresh_failures_7d,
       average_duration AS avg_duration_seconds_7d, ingestion_ts,
       ingestion_ts::DATE AS ingestion_date
FROM (
    SELECT * REPLACE (timezone('UTC', ingestion_ts) AS ingestion_ts),
        list_transform([last_refresh.start_time, last_refresh.end_time], lambda t: CASE
            WHEN regexp_full_match(trim(t, ' '),
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN timezone('UTC', TRY_CAST(
                regexp_replace(trim(t, ' '), '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ))
        END) AS times
    FROM refresh_polls
)
WHERE last_refresh.request_id IS NOT NULL
