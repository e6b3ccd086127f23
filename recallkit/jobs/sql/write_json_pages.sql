-- Lines written per batch: pages of 100 rows ordered by recall number then landed time.
WITH ranked AS (
  SELECT batch_name, recall_number,
         row_number() OVER (PARTITION BY batch_name ORDER BY recall_number, landed_at) - 1 AS r
  FROM recall_records
)
SELECT batch_name, CAST(r // 100 AS INTEGER) AS page, min(recall_number) AS first_recall_number,
       CAST(count(*) AS INTEGER) AS records
FROM ranked
GROUP BY 1, 2
