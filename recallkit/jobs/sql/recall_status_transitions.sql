-- Status changes between consecutive landed versions of each recall.
WITH versions AS (
  SELECT recall_number, landed_at, max(status) AS status FROM recall_records GROUP BY 1, 2
), steps AS (
  SELECT recall_number, lag(status) OVER (PARTITION BY recall_number ORDER BY landed_at) AS from_status,
         status AS to_status,
         row_number() OVER (PARTITION BY recall_number ORDER BY landed_at) AS n
  FROM versions
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT recall_number) AS recalls
FROM steps
WHERE n > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY 1, 2
