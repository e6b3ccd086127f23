-- One row per recall number from its latest landed version, with its count of versions.
WITH typed AS (
  SELECT recall_number, status, CASE WHEN regexp_full_match(termination_date, '[0-9]{8}') THEN try_strptime(termination_date, '%Y%m%d')::DATE END AS termination_date, batch_name, landed_at
  FROM recall_records
), versions AS (
  SELECT recall_number, CAST(count(DISTINCT landed_at) AS INTEGER) AS versions FROM typed GROUP BY 1
), latest AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC,
          status DESC NULLS LAST, termination_date DESC NULLS LAST, batch_name DESC NULLS LAST) = 1
)
SELECT l.recall_number, l.status, l.termination_date, l.batch_name, l.landed_at, v.versions
FROM latest l JOIN versions v ON l.recall_number = v.recall_number
