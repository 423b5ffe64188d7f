WITH scoped AS (
    SELECT false AS is_total, strftime(date_id, '%Y-%m') AS year_month, *
    FROM silver_daily_utilization
    UNION ALL BY NAME SELECT true AS is_total, * EXCLUDE (sku) FROM silver_daily_utilization
    UNION ALL BY NAME SELECT true AS is_total
), totals AS (
    SELECT is_total, sku, year_month, sum(sum_cu) AS total_cu, avg(sum_cu) AS avg_daily_cu,
           sum(avg_interactive) FILTER (date_id = latest) AS i,
           coalesce(sum(avg_background) FILTER (date_id = latest), 0) AS b,
           100 * avg(avg_cu) / nullif(avg(base_capacity_units), 0) AS cu_pct_of_base
    FROM (SELECT *, max(date_id) OVER (PARTITION BY sku, year_month) AS latest FROM scoped)
    GROUP BY ALL
)
SELECT is_total, sku, year_month, total_cu, avg_daily_cu,
       100 * i / nullif(i + b, 0) AS interactive_pct,
       100 - coalesce(interactive_pct, 0) AS background_pct, cu_pct_of_base,
       7776::DOUBLE AS monthly_cost_usd,
       7776 * (100 - coalesce(cu_pct_of_base, 0)) / 100 AS idle_cost_usd
FROM totals
