-- Recalls open on 2024-01-10: started by then and not terminated by then.
WITH -- Current recalls: each recall number's row of its latest landed version.
cur AS (
  SELECT * FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, recalling_firm DESC NULLS LAST, classification DESC NULLS LAST, recall_initiation_date DESC NULLS LAST, termination_date DESC NULLS LAST) = 1
),
typed AS (
  SELECT recall_number, recalling_firm, classification,
         CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END AS recall_initiation_date, CASE WHEN regexp_full_match(termination_date, '[0-9]{8}') THEN try_strptime(termination_date, '%Y%m%d')::DATE END AS ended
  FROM cur
)
SELECT recall_number, recalling_firm, classification, recall_initiation_date,
       CAST(date_diff('day', recall_initiation_date, DATE '2024-01-10') AS INTEGER) AS days_open
FROM typed
WHERE recall_initiation_date IS NOT NULL AND recall_initiation_date <= DATE '2024-01-10'
  AND (ended IS NULL OR ended > DATE '2024-01-10')
