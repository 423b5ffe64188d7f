SELECT r.refresh_id, r.item_id, r.date_id, d.datasource_id, d.gateway_id,
       g.display_name AS gateway_name, g.gateway_status
FROM fact_refresh r
LEFT JOIN silver_datasources d ON d.dataset_id = r.item_id AND d.gateway_id IS NOT NULL
    AND d.valid_from <= r.date_id AND r.date_id < coalesce(d.valid_to, 'infinity')
LEFT JOIN silver_gateways g ON g.gateway_id = d.gateway_id
    AND g.valid_from <= r.date_id AND r.date_id < coalesce(g.valid_to, 'infinity')
WHERE r.is_failure
