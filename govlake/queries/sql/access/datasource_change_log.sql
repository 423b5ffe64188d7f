WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY dataset_id, datasource_id) AS entity,
           row_number() OVER (PARTITION BY dataset_id, datasource_id ORDER BY valid_from) AS n
    FROM silver_datasources
)
SELECT v.dataset_id, v.datasource_id, v.valid_from AS change_date,
       CASE WHEN v.n = 1 THEN 'created' WHEN p.valid_to = v.valid_from THEN 'changed'
            ELSE 'returned' END AS change_type,
       p.datasource_type AS old_datasource_type,
       v.datasource_type AS new_datasource_type,
       p.gateway_id AS old_gateway_id,
       v.gateway_id AS new_gateway_id,
       p.connection_details_json AS old_connection_details_json,
       v.connection_details_json AS new_connection_details_json
FROM numbered v LEFT JOIN numbered p ON p.entity = v.entity AND p.n = v.n - 1
UNION ALL
SELECT v.dataset_id, v.datasource_id, v.valid_to, 'retired',
       v.datasource_type, NULL, v.gateway_id, NULL, v.connection_details_json, NULL
FROM numbered v
ANTI JOIN numbered s ON s.entity = v.entity AND s.n = v.n + 1 AND s.valid_from = v.valid_to
WHERE NOT v.is_current
