-- Problem codes of every landed row, in reporting order, and whether it is valid.
WITH checked AS (
  SELECT recall_number, batch_name, landed_at,
         list_filter([
           CASE WHEN (CASE WHEN regexp_full_match(trim(event_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(event_id, ' ') AS INTEGER) END) IS NULL THEN 'bad_event_id' END,
           CASE WHEN (CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END) IS NULL THEN 'bad_initiation_date' END,
           CASE WHEN (CASE WHEN regexp_full_match(report_date, '[0-9]{8}') THEN try_strptime(report_date, '%Y%m%d')::DATE END) IS NULL THEN 'bad_report_date' END,
           CASE WHEN (CASE WHEN regexp_full_match(termination_date, '[0-9]{8}') THEN try_strptime(termination_date, '%Y%m%d')::DATE END) < (CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END) THEN 'end_before_start' END,
           CASE WHEN classification IS NULL OR classification NOT IN ('Class I', 'Class II', 'Class III')
                THEN 'bad_classification' END
         ], lambda c: c IS NOT NULL) AS problems
  FROM recall_records
)
SELECT recall_number, batch_name, landed_at, problems, len(problems) = 0 AS valid
FROM checked
