SELECT item_name, item_type, status, is_failure, count(*) AS runs,
       avg(duration_seconds) AS avg_duration_s
FROM distinct_jobs GROUP BY ALL
