-- Recalls whose status differs between their first and latest landed versions.
WITH ends AS (
  SELECT recall_number,
         (list(status ORDER BY landed_at ASC, status ASC NULLS FIRST))[1] AS first_status,
         min(landed_at) AS first_landed_at,
         (list(status ORDER BY landed_at DESC, status DESC NULLS LAST))[1] AS last_status,
         max(landed_at) AS last_landed_at
  FROM recall_records GROUP BY 1
)
SELECT recall_number, first_status, last_status, first_landed_at, last_landed_at
FROM ends
WHERE first_landed_at <> last_landed_at AND first_status IS DISTINCT FROM last_status
