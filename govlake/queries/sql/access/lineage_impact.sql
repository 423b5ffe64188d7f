-- A breadth-first search from every item, one row per item and depth.
WITH RECURSIVE edges AS (
    SELECT * FROM (
        SELECT lower(regexp_extract(connection_details_json ->> 'path', '([^/]+)/*$', 1)) AS source,
               item_id AS target
        FROM bridge_item_datasource
        UNION SELECT dataset_id, report_id FROM activity_log
    )
    WHERE source IN (SELECT item_id FROM dim_item) AND target IN (SELECT item_id FROM dim_item)
), search AS (
    SELECT DISTINCT source AS upstream_id, 0 AS hops, [source] AS frontier, [source] AS seen
    FROM edges
    UNION ALL
    SELECT upstream_id, hops + 1, list(DISTINCT target), seen || list(DISTINCT target)
    FROM (SELECT *, unnest(frontier) AS source FROM search) JOIN edges USING (source)
    WHERE NOT list_contains(seen, target)
    GROUP BY upstream_id, hops, seen
)
SELECT upstream_id, unnest(frontier) AS downstream_id, hops FROM search WHERE hops > 0
