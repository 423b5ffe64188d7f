WITH outcomes AS (
    SELECT * FROM refresh_sightings
    QUALIFY row_number() OVER (
        PARTITION BY dataset_id, refresh_id
        ORDER BY ingestion_ts DESC, status NULLS FIRST, start_time NULLS FIRST) = 1
), outages AS (
    SELECT dataset_id, min(start_time) AS failing_since, count(*) AS failures
    FROM outcomes f
    WHERE status ILIKE '%fail%' AND start_time IS NOT NULL AND NOT EXISTS (
        FROM outcomes c WHERE c.dataset_id = f.dataset_id
            AND lower(c.status) = 'completed' AND c.start_time >= f.start_time)
    GROUP BY dataset_id
)
SELECT l.*, s.failing_since, s.failures, i.item_name, i.item_type,
       u.last_used, coalesce(u.last_used >= failing_since, false) AS used_while_stale
FROM lineage_impact l
JOIN outages s ON s.dataset_id = l.upstream_id
JOIN dim_item i ON i.item_id = l.downstream_id
LEFT JOIN (SELECT item_id, max(creation_time) AS last_used FROM fact_activity GROUP BY item_id) u
    ON u.item_id = l.downstream_id
