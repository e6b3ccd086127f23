-- Rows whose valid report month differs from the month named in their batch file.
WITH typed AS (
  SELECT recall_number, batch_name, landed_at, CASE WHEN regexp_full_match(report_date, '[0-9]{8}') THEN try_strptime(report_date, '%Y%m%d')::DATE END AS report_date,
         CAST(regexp_extract(batch_name, '_([0-9]{4})_([0-9]{2})\.json$', 1) AS INTEGER) AS batch_y,
         CAST(regexp_extract(batch_name, '_([0-9]{4})_([0-9]{2})\.json$', 2) AS INTEGER) AS batch_m
  FROM recall_records
)
SELECT recall_number, batch_name, report_date, landed_at,
       CAST((batch_y * 12 + batch_m) - (year(report_date) * 12 + month(report_date)) AS INTEGER) AS months_late
FROM typed
WHERE report_date IS NOT NULL
  AND (batch_y * 12 + batch_m) <> (year(report_date) * 12 + month(report_date))
