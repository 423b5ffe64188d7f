SELECT event_id, creation_time, creation_time::DATE AS date_id, activity, user_id,
       object_id AS item_id, workspace_id, refresh_type, result_status, is_failure
FROM distinct_events
