SELECT run_kind, item_id, first(run_id ORDER BY start_time, run_id) AS first_run_id,
       min(start_time) AS first_failure_time, max(start_time) AS last_failure_time,
       count(*) AS failures, last(next_start ORDER BY start_time, run_id) AS next_run_time
FROM (
    SELECT *, count(*) FILTER (NOT failed) OVER in_order AS streak,
           lead(start_time) OVER in_order AS next_start
    FROM runs WHERE start_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY run_kind, item_id ORDER BY start_time, run_id)
)
WHERE failed GROUP BY run_kind, item_id, streak
