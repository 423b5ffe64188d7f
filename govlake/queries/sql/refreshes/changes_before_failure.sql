SELECT r.refresh_id, r.item_id, r.start_time, a.event_id, a.creation_time, a.activity, a.user_id,
       date_diff('second', date_trunc('second', a.creation_time),
                 date_trunc('second', r.start_time)) AS seconds_before
FROM fact_refresh r
LEFT JOIN fact_activity a ON a.item_id = r.item_id
    AND a.creation_time >= r.start_time - INTERVAL 24 HOUR AND a.creation_time < r.start_time
WHERE r.is_failure
