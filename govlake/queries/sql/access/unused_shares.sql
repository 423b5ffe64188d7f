SELECT s.item_id, s.principal_identifier, s.access_right, s.user_type,
       max(a.creation_time) AS last_used, (DATE '2025-04-13' - last_used::DATE)::INT AS days_unused
FROM bronze_item_users s
LEFT JOIN fact_activity a
    ON a.item_id = s.item_id AND lower(a.user_id) = lower(s.principal_identifier)
WHERE s.is_current AND s.principal_type = 'User' AND s.principal_identifier IS NOT NULL
GROUP BY s.item_id, s.principal_identifier, s.access_right, s.user_type
HAVING last_used IS NULL OR days_unused > 45
