WITH recent AS (
    SELECT item_id, timezone('UTC', ingestion_ts) AS ingestion_ts,
           dense_rank() OVER (ORDER BY ingestion_ts DESC) AS age
    FROM item_scans QUALIFY age <= 2
), listed AS (
    SELECT item_id, bool_or(age = 1) AS is_listed, bool_or(age = 2) AS was_listed
    FROM recent GROUP BY item_id
), stored AS (
    SELECT item_id, count(*) AS versions, count(*) FILTER (is_old) AS old_versions,
           max(valid_from) FILTER (is_old) AS last_old_start
    FROM (SELECT *, ingestion_ts < (SELECT max(ingestion_ts) FROM recent) AS is_old
          FROM bronze_items)
    GROUP BY item_id
)
SELECT item_id,
       CASE WHEN NOT is_listed THEN 'retired'
            WHEN was_listed AND versions = old_versions THEN 'unchanged'
            WHEN was_listed THEN 'changed'
            WHEN old_versions > 0 THEN 'returned'
            ELSE 'inserted' END AS action,
       CASE WHEN was_listed THEN last_old_start END AS previous_valid_from, versions
FROM listed JOIN stored USING (item_id)
