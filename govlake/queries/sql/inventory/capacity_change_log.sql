WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY capacity_id ORDER BY valid_from) AS n
    FROM silver_capacities
)
SELECT v.capacity_id, v.valid_from AS change_date,
       CASE WHEN v.n = 1 THEN 'created' WHEN p.valid_to = v.valid_from THEN 'changed'
            ELSE 'returned' END AS change_type,
       p.capacity_name AS old_capacity_name, v.capacity_name AS new_capacity_name,
       p.sku AS old_sku, v.sku AS new_sku,
       p.region AS old_region, v.region AS new_region,
       p.state AS old_state, v.state AS new_state
FROM numbered v LEFT JOIN numbered p ON p.capacity_id = v.capacity_id AND p.n = v.n - 1
UNION ALL
SELECT v.capacity_id, v.valid_to, 'retired',
       v.capacity_name, NULL, v.sku, NULL, v.region, NULL, v.state, NULL
FROM numbered v
ANTI JOIN numbered s
    ON s.capacity_id = v.capacity_id AND s.n = v.n + 1 AND s.valid_from = v.valid_to
WHERE NOT v.is_current
