-- Distinct lots of each current recall's code information.
WITH cur AS (
  SELECT recall_number, code_info, termination_date FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, code_info DESC NULLS LAST) = 1
), lists AS (
  SELECT recall_number, termination_date, unnest(string_split(code_info, 'Lot #:')[2:]) AS list FROM cur
), lots AS (
  SELECT recall_number, termination_date, trim(unnest(string_split(string_split(list, ';')[1], ',')), ' ') AS lot FROM lists
)
SELECT DISTINCT lot, recall_number,
       NOT coalesce(regexp_full_match(termination_date, '[0-9]{8}') AND try_strptime(termination_date, '%Y%m%d') IS NOT NULL, false) AS open
FROM lots WHERE lot <> ''
