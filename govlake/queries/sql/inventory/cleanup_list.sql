SELECT DISTINCT item_name, item_type, last_seen_date, days_since_last_seen, lifecycle_status
FROM fact_item_lifecycle JOIN dim_item USING (item_id)
