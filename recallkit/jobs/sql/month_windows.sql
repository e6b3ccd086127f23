-- First and last day of each record's report month and its batch file name.
WITH typed AS (
  SELECT recall_number, landed_at,
         CASE WHEN regexp_full_match(report_date, '[0-9]{8}')
              THEN try_strptime(report_date, '%Y%m%d')::DATE END AS d
  FROM recall_records
)
SELECT
  recall_number, landed_at,
  strftime(date_trunc('month', d), '%Y%m%d') AS month_start,
  strftime(last_day(d), '%Y%m%d') AS month_end,
  'recalls_' || strftime(d, '%Y_%m') || '.json' AS file_name
FROM typed
