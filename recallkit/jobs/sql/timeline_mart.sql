-- Timeline mart: lifecycle columns of the enriched table.
SELECT
  recall_number,
  recalling_firm,
  CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}')
       THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END AS recall_initiation_date,
  coalesce(CASE WHEN regexp_full_match(termination_date, '[0-9]{8}')
                THEN try_strptime(termination_date, '%Y%m%d')::DATE END,
           DATE '9999-12-31') AS termination_date,
  status,
  CASE WHEN regexp_full_match(center_classification_date, '[0-9]{8}')
       THEN try_strptime(center_classification_date, '%Y%m%d')::DATE END AS center_classification_date,
  CASE WHEN regexp_full_match(trim(event_id, ' '), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(event_id, ' ') AS INTEGER) END AS event_id
FROM recall_records
