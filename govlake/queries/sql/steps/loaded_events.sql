-- The bronze audit log without its source records, whose JSON layout is free.
SELECT * FROM typed_events
QUALIFY ingestion_ts = min(ingestion_ts) OVER (PARTITION BY ingestion_date)
