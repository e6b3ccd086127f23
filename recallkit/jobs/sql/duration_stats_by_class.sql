-- Duration statistics of closed recalls (both dates valid) per classification.
WITH -- Current recalls: each recall number's row of its latest landed version.
cur AS (
  SELECT * FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, recall_initiation_date DESC NULLS LAST, termination_date DESC NULLS LAST, classification DESC NULLS LAST) = 1
),
closed AS (
  SELECT classification,
         CAST(date_diff('day', CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END, CASE WHEN regexp_full_match(termination_date, '[0-9]{8}') THEN try_strptime(termination_date, '%Y%m%d')::DATE END) AS INTEGER) AS d
  FROM cur
  WHERE CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END IS NOT NULL AND CASE WHEN regexp_full_match(termination_date, '[0-9]{8}') THEN try_strptime(termination_date, '%Y%m%d')::DATE END IS NOT NULL
)
SELECT classification, count(*) AS closed, min(d) AS min_days, max(d) AS max_days,
       avg(d) AS avg_days, count(*) FILTER (WHERE d < 0) AS negative
FROM closed
GROUP BY 1
