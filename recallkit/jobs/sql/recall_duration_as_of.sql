-- Durations with open recalls (NULL, invalid or 9999-12-31 end) counted up to 2024-01-10.
WITH typed AS (
  SELECT
    recall_number, landed_at,
    CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}')
         THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END AS started,
    CASE WHEN regexp_full_match(termination_date, '[0-9]{8}')
         THEN try_strptime(termination_date, '%Y%m%d')::DATE END AS ended
  FROM recall_records
)
SELECT
  recall_number, landed_at,
  (ended IS NULL OR ended = DATE '9999-12-31') AS is_open,
  CAST(date_diff('day', started,
       CASE WHEN ended IS NULL OR ended = DATE '9999-12-31' THEN DATE '2024-01-10' ELSE ended END)
       AS INTEGER) AS recall_duration
FROM typed
