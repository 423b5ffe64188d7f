SELECT DISTINCT item_type FROM dim_item
