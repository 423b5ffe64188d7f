WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY valid_from) AS n
    FROM silver_items
)
SELECT v.item_id, v.valid_from AS change_date,
       CASE WHEN v.n = 1 THEN 'created' WHEN p.valid_to = v.valid_from THEN 'changed'
            ELSE 'returned' END AS change_type,
       p.item_name AS old_item_name, v.item_name AS new_item_name,
       p.workspace_id AS old_workspace_id, v.workspace_id AS new_workspace_id,
       p.state AS old_state, v.state AS new_state
FROM numbered v LEFT JOIN numbered p ON p.item_id = v.item_id AND p.n = v.n - 1
UNION ALL
SELECT v.item_id, v.valid_to, 'retired',
       v.item_name, NULL, v.workspace_id, NULL, v.state, NULL
FROM numbered v
ANTI JOIN numbered s
    ON s.item_id = v.item_id AND s.n = v.n + 1 AND s.valid_from = v.valid_to
WHERE NOT v.is_current
