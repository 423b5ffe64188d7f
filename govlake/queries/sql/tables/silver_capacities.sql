SELECT capacity_id, display_name AS capacity_name, sku, region, state,
       regexp_matches(sku, '^([Tt][Rr][Ii][Aa][Ll]|[Ff][Tt]1)') AS is_trial_sku,
       v.ingestion_ts, v.ingestion_date, v.valid_from, v.valid_to, v.is_current
FROM (
    SELECT * FROM bronze_capacities
    QUALIFY ingestion_ts = max(ingestion_ts) OVER (PARTITION BY capacity_id, valid_from)
) v
