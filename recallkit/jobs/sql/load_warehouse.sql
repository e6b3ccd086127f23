-- Current recalls with their firm's key, one row for each place they name.
WITH current AS (
  SELECT * FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, distribution_pattern DESC NULLS LAST,
    recalling_firm DESC NULLS LAST, classification DESC NULLS LAST, recall_initiation_date DESC NULLS LAST,
    termination_date DESC NULLS LAST) = 1
), named AS (
  SELECT DISTINCT recall_number, place FROM (
    SELECT recall_number, upper(trim(unnest(string_split(distribution_pattern, ',')), ' ')) AS place FROM current)
  WHERE place <> ''
)
SELECT c.recall_number, lower(regexp_replace(trim(recalling_firm, ' '), ' +', ' ', 'g')) AS firm_key, place, classification,
       CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}')
            THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END AS recall_initiation_date,
       CASE WHEN regexp_full_match(termination_date, '[0-9]{8}')
            THEN try_strptime(termination_date, '%Y%m%d')::DATE END AS termination_date
FROM current c LEFT JOIN named n ON c.recall_number IS NOT DISTINCT FROM n.recall_number
