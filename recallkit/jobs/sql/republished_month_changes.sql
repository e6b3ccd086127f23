-- Batches landed in two or more versions: first and latest version compared.
WITH versions AS (
  SELECT batch_name, landed_at, count(*) AS n FROM recall_records GROUP BY 1, 2
),
bounds AS (
  SELECT batch_name, CAST(count(*) AS INTEGER) AS versions, min(landed_at) AS first_landed_at,
         max(landed_at) AS last_landed_at, arg_min(n, landed_at) AS first_rows,
         arg_max(n, landed_at) AS last_rows
  FROM versions GROUP BY 1 HAVING count(*) >= 2
),
first_set AS (
  SELECT DISTINCT r.batch_name, r.recall_number FROM recall_records r
  JOIN bounds b ON r.batch_name = b.batch_name AND r.landed_at = b.first_landed_at
),
last_set AS (
  SELECT DISTINCT r.batch_name, r.recall_number FROM recall_records r
  JOIN bounds b ON r.batch_name = b.batch_name AND r.landed_at = b.last_landed_at
)
SELECT b.batch_name, b.versions, b.first_landed_at, b.last_landed_at, b.first_rows, b.last_rows,
       (SELECT count(*) FROM (SELECT recall_number FROM last_set l WHERE l.batch_name = b.batch_name
                              EXCEPT SELECT recall_number FROM first_set f WHERE f.batch_name = b.batch_name)) AS new_recalls,
       (SELECT count(*) FROM (SELECT recall_number FROM first_set f WHERE f.batch_name = b.batch_name
                              EXCEPT SELECT recall_number FROM last_set l WHERE l.batch_name = b.batch_name)) AS dropped_recalls
FROM bounds b
