WITH tried AS (
    SELECT sku, count(*) AS buckets,
           arg_max(base_capacity_units, window_start_time) AS current_units,
           1::BIGINT << exponent AS recommended_units,
           100 * count(*) FILTER (cus <= 30 * (1::BIGINT << exponent)) / count(*) AS covered_pct
    FROM (SELECT *, unnest(range(1, 40)) AS exponent FROM bronze_cu_buckets WHERE cus IS NOT NULL)
    GROUP BY sku, exponent
)
SELECT *, CASE sign(recommended_units - current_units)
               WHEN -1 THEN 'shrink' WHEN 0 THEN 'keep' WHEN 1 THEN 'grow' END AS advice
FROM tried WHERE covered_pct >= 99
QUALIFY recommended_units = min(recommended_units) OVER (PARTITION BY sku)
