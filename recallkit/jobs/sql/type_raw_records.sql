-- Landed records typed: event id as INT, the four report dates as DATE.
SELECT
  recall_number,
  CASE WHEN regexp_full_match(trim(event_id, ' '), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(event_id, ' ') AS INTEGER) END AS event_id,
  CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}')
       THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END AS recall_initiation_date,
  CASE WHEN regexp_full_match(center_classification_date, '[0-9]{8}')
       THEN try_strptime(center_classification_date, '%Y%m%d')::DATE END AS center_classification_date,
  CASE WHEN regexp_full_match(termination_date, '[0-9]{8}')
       THEN try_strptime(termination_date, '%Y%m%d')::DATE END AS termination_date,
  CASE WHEN regexp_full_match(report_date, '[0-9]{8}')
       THEN try_strptime(report_date, '%Y%m%d')::DATE END AS report_date,
  batch_name,
  landed_at
FROM recall_records
