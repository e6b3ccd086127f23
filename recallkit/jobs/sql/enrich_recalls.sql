-- Cleaned records with recall duration in days and the high-risk flag.
WITH typed AS (
  SELECT
    recall_number, landed_at, classification,
    CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}')
         THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END AS recall_initiation_date,
    coalesce(CASE WHEN regexp_full_match(termination_date, '[0-9]{8}')
                  THEN try_strptime(termination_date, '%Y%m%d')::DATE END,
             DATE '9999-12-31') AS termination_date
  FROM recall_records
)
SELECT
  recall_number, landed_at, classification, recall_initiation_date, termination_date,
  CAST(date_diff('day', recall_initiation_date, termination_date) AS INTEGER) AS recall_duration,
  coalesce(classification = 'Class I', false) AS is_high_risk
FROM typed
