SELECT ingestion_date, count(*) AS items, sum(sum_cu) AS total_cu
FROM bronze_item_metrics GROUP BY ALL
