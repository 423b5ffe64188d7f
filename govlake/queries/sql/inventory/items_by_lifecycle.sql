SELECT lifecycle_status, count(*) AS tracked_items FROM fact_item_lifecycle GROUP BY ALL
