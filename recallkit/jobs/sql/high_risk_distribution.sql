-- Location pieces and durations of recalls classified exactly 'Class I'.
SELECT
  recall_number,
  recalling_firm,
  trim(piece, ' ') AS distribution_location,
  CAST(date_diff('day',
       CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}')
            THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END,
       coalesce(CASE WHEN regexp_full_match(termination_date, '[0-9]{8}')
                     THEN try_strptime(termination_date, '%Y%m%d')::DATE END,
                DATE '9999-12-31')) AS INTEGER) AS recall_duration
FROM (
  SELECT *, unnest(string_split(distribution_pattern, ',')) AS piece
  FROM recall_records
  WHERE classification = 'Class I'
) AS pieces
