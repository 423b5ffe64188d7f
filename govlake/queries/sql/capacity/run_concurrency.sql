WITH periods AS (
    SELECT capacity_id, date_id, date_trunc('second', start_time) AS began,
           began + to_seconds(duration_seconds) AS ended
    FROM placed_runs WHERE duration_seconds > 0
), moments AS (
    SELECT capacity_id, began AS moment, true AS is_start FROM periods
    UNION ALL
    SELECT capacity_id, unnest(range(date_id + INTERVAL 1 DAY, ended, INTERVAL 1 DAY)), false
    FROM periods
), crowds AS (
    SELECT *, (SELECT count(*) FROM periods o
               WHERE o.capacity_id IS NOT DISTINCT FROM m.capacity_id
                 AND o.began <= moment AND moment < o.ended) AS under_way
    FROM moments m
)
SELECT capacity_id, moment::DATE AS date_id, count(*) FILTER (is_start) AS runs_started,
       max(under_way) AS peak_runs, first(moment ORDER BY under_way DESC, moment) AS peak_time
FROM crowds GROUP BY ALL
