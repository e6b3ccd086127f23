-- Versions that follow a Terminated one, other statuses passed over, and say Ongoing.
WITH versions AS (
  SELECT recall_number, landed_at, version_id, status FROM recall_updates
  QUALIFY row_number() OVER (PARTITION BY recall_number, landed_at ORDER BY version_id DESC) = 1
), relevant AS (
  SELECT *, lag(status) OVER w AS before, lag(version_id) OVER w AS before_id, lag(landed_at) OVER w AS before_at
  FROM versions WHERE status IN ('Ongoing', 'Terminated')
  WINDOW w AS (PARTITION BY recall_number ORDER BY landed_at)
)
SELECT recall_number, before_id AS terminated_version, before_at AS terminated_at,
       version_id AS reopened_version, landed_at AS reopened_at
FROM relevant WHERE status = 'Ongoing' AND before = 'Terminated'
