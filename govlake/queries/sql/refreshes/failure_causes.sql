SELECT run_kind, date_trunc('week', date_id)::DATE AS week_start_date, error_code,
       count(*) AS failures, count(DISTINCT item_id) AS affected_items,
       coalesce(sum(duration_seconds), 0)::BIGINT AS lost_seconds
FROM runs WHERE failed GROUP BY ALL
