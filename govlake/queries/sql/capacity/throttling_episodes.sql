WITH throttled AS (
    SELECT sku, window_start_time AS t, cus,
           greatest(interactive_delay_pct, interactive_rejection_pct, background_rejection_pct)
               AS pct,
           t > lag(t) OVER (PARTITION BY sku ORDER BY t) + INTERVAL 30 SECOND AS after_gap
    FROM bronze_cu_buckets
    WHERE interactive_delay_pct > 100 OR interactive_rejection_pct > 100
       OR background_rejection_pct > 100
)
SELECT sku, min(t) AS episode_start, max(t) + INTERVAL 30 SECOND AS episode_end,
       count(*) AS buckets, max(pct) AS peak_pct, sum(cus) AS sum_cu
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY sku ORDER BY t) AS episode
      FROM throttled)
GROUP BY sku, episode
