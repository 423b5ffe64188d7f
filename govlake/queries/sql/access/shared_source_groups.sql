WITH RECURSIVE linked AS (
    SELECT DISTINCT a.item_id AS one, b.item_id AS other
    FROM bridge_item_datasource a JOIN bridge_item_datasource b USING (datasource_id)
), reached AS (
    SELECT item_id AS dataset_id, item_id AS member FROM bridge_item_datasource
    UNION
    SELECT dataset_id, other FROM reached JOIN linked ON one = member
)
SELECT dataset_id, min(member) AS group_id, count(DISTINCT member) AS group_size,
       count(DISTINCT datasource_id) AS group_sources
FROM reached JOIN bridge_item_datasource ON item_id = member
GROUP BY dataset_id
