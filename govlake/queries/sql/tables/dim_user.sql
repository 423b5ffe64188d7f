SELECT DISTINCT user_id AS user_key, user_id AS user_email
FROM fact_activity WHERE user_id IS NOT NULL
