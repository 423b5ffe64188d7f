SELECT date_id, b.total_cu, coalesce(b.buckets, 0) AS buckets, s.total_cu AS total_cu_item,
       coalesce(s.items, 0) AS item_rows
FROM bucket_totals b
FULL JOIN (SELECT ingestion_date AS date_id, * FROM snapshot_totals) s USING (date_id)
