SELECT r.refresh_id, r.item_id, r.start_time, r.is_failure, a.event_id, a.user_id, a.creation_time
FROM fact_refresh r
LEFT JOIN fact_activity a ON a.item_id = r.item_id AND a.activity = 'RefreshDataset'
    AND a.creation_time BETWEEN r.start_time - INTERVAL 5 MINUTE
                            AND r.start_time + INTERVAL 5 MINUTE
WHERE r.refresh_type = 'OnDemand'
QUALIFY row_number() OVER (
    PARTITION BY r.refresh_id, r.item_id
    ORDER BY abs(epoch_us(a.creation_time) - epoch_us(r.start_time)),
             a.creation_time, a.event_id) = 1
