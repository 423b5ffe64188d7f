WITH facts AS (
    SELECT item_id, refresh_id, coalesce(is_failure, false) AS failed, duration_seconds, end_time
    FROM fact_refresh
    UNION ALL BY NAME SELECT item_id, [user_id] AS actor FROM fact_activity
), scoped AS (
    SELECT false AS is_total, item_type, facts.* FROM dim_item LEFT JOIN facts USING (item_id)
    UNION ALL BY NAME SELECT true AS is_total, * FROM facts
    UNION ALL BY NAME SELECT true AS is_total
)
SELECT is_total, item_type, count(refresh_id) AS total_refreshes,
       count(*) FILTER (failed) AS failed_refreshes,
       100 * (total_refreshes - failed_refreshes) / nullif(total_refreshes, 0) AS success_rate_pct,
       avg(duration_seconds) AS avg_duration_s,
       (DATE '2025-04-13' - max(end_time::DATE) FILTER (NOT failed))::INT AS days_since_refresh,
       count(DISTINCT actor) AS distinct_publishers,
       CASE WHEN failed_refreshes > 0 THEN '#C76A5F' ELSE '#45B499' END AS failed_color,
       CASE WHEN success_rate_pct >= 90 THEN '#45B499' WHEN success_rate_pct >= 70 THEN '#DCB35A'
            ELSE '#C76A5F' END AS rate_color
FROM scoped GROUP BY is_total, item_type
