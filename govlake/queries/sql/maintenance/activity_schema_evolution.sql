SELECT event_id, timezone('UTC', ingestion_ts)::DATE AS ingestion_date, activity,
       json_extract_string(
           CASE WHEN ingestion_date >= DATE '2025-03-01' AND json_valid(extra_json)
                THEN extra_json END, 'ConsumptionMethod') AS consumption_method
FROM activity_log
QUALIFY ingestion_ts = min(ingestion_ts) OVER (PARTITION BY ingestion_date)
