SELECT item_type, count(*) AS total_items,
       row_number() OVER (ORDER BY count(*) DESC, item_type NULLS FIRST)::INT AS place
FROM dim_item GROUP BY item_type
