-- Validity periods of every recall from the versions of all exports at once.
WITH versions AS (
  SELECT recall_number, landed_at, status, classification,
         CASE WHEN regexp_full_match(termination_date, '[0-9]{8}') THEN try_strptime(termination_date, '%Y%m%d')::DATE END AS termination_date
  FROM recall_updates
  QUALIFY row_number() OVER (PARTITION BY recall_number, landed_at ORDER BY version_id DESC) = 1
), marked AS (
  SELECT *, CASE WHEN lag(1) OVER w IS NULL OR lag(status) OVER w IS DISTINCT FROM status
      OR lag(classification) OVER w IS DISTINCT FROM classification
      OR lag(termination_date) OVER w IS DISTINCT FROM termination_date THEN 1 ELSE 0 END AS begins
  FROM versions WINDOW w AS (PARTITION BY recall_number ORDER BY landed_at)
), runs AS (
  SELECT *, sum(begins) OVER (PARTITION BY recall_number ORDER BY landed_at) AS run FROM marked
), periods AS (
  SELECT recall_number, min(landed_at) AS valid_from, any_value(status) AS status, any_value(classification) AS classification,
         any_value(termination_date) AS termination_date, count(*)::INT AS versions
  FROM runs GROUP BY recall_number, run
)
SELECT recall_number, valid_from, lead(valid_from) OVER (PARTITION BY recall_number ORDER BY valid_from) AS valid_to,
       status, classification, termination_date, versions
FROM periods
