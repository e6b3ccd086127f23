-- Per month: current recalls opened, closed, and open at month end, counting recalls with a
-- valid initiation whose valid termination (if any) is not in an earlier month; every calendar
-- month from the first to the last opening or closing.
WITH cur AS (
  SELECT * FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC,
          recall_initiation_date DESC NULLS LAST, termination_date DESC NULLS LAST) = 1
), typed AS (
  SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END) AS DATE) AS om,
         CAST(date_trunc('month', CASE WHEN regexp_full_match(termination_date, '[0-9]{8}') THEN try_strptime(termination_date, '%Y%m%d')::DATE END) AS DATE) AS cm
  FROM cur WHERE CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END IS NOT NULL
), counted AS (
  SELECT * FROM typed WHERE cm IS NULL OR cm >= om
), events AS (
  SELECT om AS m FROM counted UNION ALL SELECT cm FROM counted WHERE cm IS NOT NULL
), months AS (
  SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS month FROM events
)
SELECT month,
       (SELECT count(*) FROM counted WHERE om = month) AS opened,
       (SELECT count(*) FROM counted WHERE cm = month) AS closed,
       (SELECT count(*) FROM counted WHERE om <= month AND (cm IS NULL OR cm > month)) AS backlog
FROM months
