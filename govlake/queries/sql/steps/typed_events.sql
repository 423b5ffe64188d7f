-- The audit records of all fetches, typed.
SELECT event_id,
       list_transform([creation_time], lambda t: CASE
           WHEN regexp_full_match(trim(t, ' '),
               '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
           THEN timezone('UTC', TRY_CAST(
               regexp_replace(trim(t, ' '), '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ))
       END)[1] AS creation_time,
       activity, user_id, workspace_id, item_name,
       CASE WHEN object_id != '' THEN object_id
            WHEN dataset_id != '' THEN dataset_id
            ELSE report_id END AS object_id,
       refresh_type,
       CASE WHEN result_status != '' THEN result_status ELSE status END AS result_status,
       timezone('UTC', ingestion_ts) AS ingestion_ts,
       timezone('UTC', activity_log.ingestion_ts)::DATE AS ingestion_date
FROM activity_log
