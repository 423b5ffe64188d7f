SELECT capacity_id, capacity_name, sku, region, state, is_trial_sku
FROM silver_capacities WHERE is_current
