SELECT status, count(*) AS refreshes FROM bronze_refresh_history GROUP BY status
