WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY gateway_id) AS entity,
           row_number() OVER (PARTITION BY gateway_id ORDER BY valid_from) AS n
    FROM silver_gateways
)
SELECT v.gateway_id, v.valid_from AS change_date,
       CASE WHEN v.n = 1 THEN 'created' WHEN p.valid_to = v.valid_from THEN 'changed'
            ELSE 'returned' END AS change_type,
       p.display_name AS old_display_name,
       v.display_name AS new_display_name,
       p.type AS old_type,
       v.type AS new_type,
       p.gateway_status AS old_gateway_status,
       v.gateway_status AS new_gateway_status,
       p.gateway_annotation AS old_gateway_annotation,
       v.gateway_annotation AS new_gateway_annotation
FROM numbered v LEFT JOIN numbered p ON p.entity = v.entity AND p.n = v.n - 1
UNION ALL
SELECT v.gateway_id, v.valid_to, 'retired',
       v.display_name, NULL, v.type, NULL, v.gateway_status, NULL, v.gateway_annotation, NULL
FROM numbered v
ANTI JOIN numbered s ON s.entity = v.entity AND s.n = v.n + 1 AND s.valid_from = v.valid_to
WHERE NOT v.is_current
