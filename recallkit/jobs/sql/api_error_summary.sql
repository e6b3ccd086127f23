-- Per endpoint and status: requests, crawls, unreadable bodies and retried requests.
WITH marked AS (
  SELECT endpoint, http_status, crawl_id,
         (body IS NULL OR NOT coalesce(json_valid(body), false)) AS unreadable,
         row_number() OVER (PARTITION BY crawl_id, skip ORDER BY requested_at, request_id) > 1 AS retried
  FROM api_responses
)
SELECT endpoint, http_status, count(*) AS requests, count(DISTINCT crawl_id) AS crawls,
       count(*) FILTER (WHERE unreadable) AS unreadable, count(*) FILTER (WHERE retried) AS retried
FROM marked
GROUP BY 1, 2
