SELECT lookup, ingestion_ts, status_code, status_code >= 400 AS is_skipped, count(*) AS calls,
       count(*) FILTER (status_code < 400 AND json_type(answer) IS DISTINCT FROM 'OBJECT')
           AS unreadable,
       coalesce(sum(json_array_length(answer, '$.value')), 0)::BIGINT AS records
FROM (SELECT *, CASE WHEN status_code < 400 AND json_valid(body) THEN body END AS answer
      FROM lookup_calls)
GROUP BY lookup, ingestion_ts, status_code
