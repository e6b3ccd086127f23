-- Per landed file version: rows, rows left after removing full-row repeats, and repeats.
WITH r AS (SELECT batch_name, landed_at, count(*) AS rows FROM recall_records GROUP BY 1, 2),
d AS (SELECT batch_name, landed_at, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM recall_records) x GROUP BY 1, 2)
SELECT r.batch_name, r.landed_at, r.rows, d.distinct_rows, r.rows - d.distinct_rows AS duplicates
FROM r JOIN d ON r.batch_name = d.batch_name AND r.landed_at = d.landed_at
