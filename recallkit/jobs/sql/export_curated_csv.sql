-- The enriched projection that must survive a CSV round trip unchanged.
WITH typed AS (
  SELECT recall_number, coalesce(product_description, 'Unknown') AS product_description,
         distribution_pattern, classification,
         CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END AS started,
         coalesce(CASE WHEN regexp_full_match(termination_date, '[0-9]{8}') THEN try_strptime(termination_date, '%Y%m%d')::DATE END, DATE '9999-12-31') AS termination_date
  FROM recall_records
)
SELECT recall_number, product_description, distribution_pattern, termination_date,
       CAST(date_diff('day', started, termination_date) AS INTEGER) AS recall_duration,
       coalesce(classification = 'Class I', false) AS is_high_risk
FROM typed
