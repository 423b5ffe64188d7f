WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY valid_from) AS n
    FROM silver_workspaces
)
SELECT v.workspace_id, v.valid_from AS change_date,
       CASE WHEN v.n = 1 THEN 'created' WHEN p.valid_to = v.valid_from THEN 'changed'
            ELSE 'returned' END AS change_type,
       p.workspace_name AS old_workspace_name, v.workspace_name AS new_workspace_name,
       p.capacity_id AS old_capacity_id, v.capacity_id AS new_capacity_id,
       p.state AS old_state, v.state AS new_state
FROM numbered v LEFT JOIN numbered p ON p.workspace_id = v.workspace_id AND p.n = v.n - 1
UNION ALL
SELECT v.workspace_id, v.valid_to, 'retired',
       v.workspace_name, NULL, v.capacity_id, NULL, v.state, NULL
FROM numbered v
ANTI JOIN numbered s
    ON s.workspace_id = v.workspace_id AND s.n = v.n + 1 AND s.valid_from = v.valid_to
WHERE NOT v.is_current
