SELECT row_number() OVER (
           ORDER BY sum_cu DESC NULLS LAST, item_id, billing_type NULLS FIRST,
                    artifact_kind NULLS FIRST, sum_duration_s NULLS FIRST, delta_cu NULLS FIRST
       )::INT AS place,
       item_id, item_name, workspace_name, billing_type, artifact_kind, sum_cu, sum_duration_s,
       delta_cu
FROM silver_item_metrics
WHERE ingestion_date = (SELECT max(ingestion_date) FROM silver_item_metrics)
QUALIFY place <= 20
