SELECT grouping(capacity_name) = 1 AS is_total, capacity_name,
       CASE WHEN count(DISTINCT [projected_saturation_date]) = 1
            THEN min(projected_saturation_date) END AS projected_saturation_date,
       CASE WHEN count(DISTINCT [weeks_to_saturation]) = 1
            THEN min(weeks_to_saturation) END AS weeks_to_saturation,
       CASE WHEN count(DISTINCT [current_headroom_pct]) = 1
            THEN min(current_headroom_pct) END AS current_headroom_pct,
       CASE WHEN count(DISTINCT [growth_pct_per_week]) = 1
            THEN min(growth_pct_per_week) END AS weekly_cu_growth_pct,
       concat(CASE WHEN count(DISTINCT forecast_confidence) = 1 THEN min(forecast_confidence) END,
              ' — ',
              CASE WHEN count(DISTINCT confidence_caveat) = 1 THEN min(confidence_caveat) END)
           AS confidence_label,
       CASE WHEN bool_and(forecast_confidence = 'High') THEN '#45B499'
            WHEN bool_and(forecast_confidence = 'Medium') THEN '#DCB35A'
            WHEN bool_and(forecast_confidence = 'Low') THEN '#C76A5F'
            ELSE '#A89C86' END AS confidence_color
FROM capacity_planning_summary LEFT JOIN dim_capacity USING (capacity_id)
GROUP BY ROLLUP (capacity_name)
