SELECT *, greatest(last_refresh_date, last_job_date, last_activity_date) AS last_seen_date,
       (DATE '2025-04-13' - last_seen_date::DATE)::INT AS days_since_last_seen,
       CASE WHEN days_since_last_seen > 60 THEN 'Cleanup Candidate'
            WHEN days_since_last_seen > 45 THEN 'Inactive'
            WHEN days_since_last_seen IS NOT NULL THEN 'Active'
            ELSE 'No Activity Recorded' END AS lifecycle_status
FROM (
    SELECT item_id,
        (SELECT max(end_time) FROM fact_refresh WHERE item_id = i.item_id) AS last_refresh_date,
        (SELECT max(end_time) FROM fact_item_job_history WHERE item_id = i.item_id)
            AS last_job_date,
        (SELECT max(creation_time) FROM fact_activity WHERE item_id = i.item_id)
            AS last_activity_date
    FROM dim_item i
)
