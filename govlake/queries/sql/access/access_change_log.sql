WITH grants AS (
    SELECT 'workspace' AS scope, workspace_id AS object_id, principal_id AS principal,
           role AS level, valid_from, valid_to
    FROM silver_workspace_roles
    UNION ALL
    SELECT 'item', item_id, principal_identifier, access_right, valid_from, valid_to
    FROM silver_item_users
), neighbours AS (
    SELECT *, lag(level) OVER in_order AS previous_level,
           lag(valid_to) OVER in_order IS NOT DISTINCT FROM valid_from AS continues,
           lead(valid_from) OVER in_order AS next_start
    FROM grants
    WINDOW in_order AS (PARTITION BY scope, object_id, principal ORDER BY valid_from)
)
SELECT scope, object_id, principal, valid_from AS change_date, 'changed' AS change_type,
       previous_level AS old_level, level AS new_level
FROM neighbours WHERE continues AND previous_level IS DISTINCT FROM level
UNION ALL
SELECT scope, object_id, principal, valid_from, 'granted', NULL, level
FROM neighbours WHERE NOT continues
UNION ALL
SELECT scope, object_id, principal, valid_to, 'revoked', level, NULL
FROM neighbours WHERE valid_to IS NOT NULL AND valid_to IS DISTINCT FROM next_start
