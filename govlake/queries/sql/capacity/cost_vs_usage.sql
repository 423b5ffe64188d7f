SELECT *, sum_cu / nullif(activity_events_14d, 0) AS cu_per_event
FROM (
    SELECT m.*,
        (SELECT count(*) FROM fact_activity WHERE item_id = m.item_id AND date_id = m.date_id)
            AS activity_events,
        (SELECT count(*) FROM fact_refresh WHERE item_id = m.item_id AND date_id = m.date_id)
            AS refreshes,
        (SELECT count(*) FROM fact_refresh
         WHERE item_id = m.item_id AND date_id = m.date_id AND is_failure) AS failed_refreshes,
        (SELECT count(*) FROM fact_activity
         WHERE item_id = m.item_id AND m.date_id - date_id BETWEEN 1 AND 14) AS activity_events_14d,
        (SELECT count(*) FROM fact_refresh
         WHERE item_id = m.item_id AND m.date_id - date_id BETWEEN 1 AND 14) AS refreshes_14d
    FROM (SELECT item_id, ingestion_date AS date_id, sum(sum_cu) AS sum_cu
          FROM bronze_item_metrics GROUP BY ALL) m
)
