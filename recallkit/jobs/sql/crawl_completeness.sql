-- Per crawl, using each skip's latest request: records fetched against the reported total.
WITH pages AS (
  SELECT crawl_id, endpoint, window_start, skip, requested_at, request_id, http_status,
         (http_status = 200 AND coalesce(json_type(jbody) = 'OBJECT', false)) AS usable,
         (http_status NOT IN (200, 404) OR (http_status = 200 AND NOT coalesce(json_type(jbody) = 'OBJECT', false))) AS failed_page,
         jbody AS body
  FROM (SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS jbody FROM api_responses) v
), chosen AS (
  SELECT * FROM pages
  QUALIFY row_number() OVER (PARTITION BY crawl_id, skip ORDER BY requested_at DESC, request_id DESC) = 1
), per_crawl AS (
  SELECT crawl_id, min(endpoint) AS endpoint, min(window_start) AS window_start,
         min(skip) AS first_skip, CAST(count(*) AS INTEGER) AS pages,
         CAST(sum(CASE WHEN usable AND json_type(body, '$.results') = 'ARRAY'
                       THEN json_array_length(body, '$.results') ELSE 0 END) AS BIGINT) AS fetched,
         arg_min(CAST(json_extract(body, '$.meta.results.total') AS BIGINT), skip)
           FILTER (WHERE usable) AS reported_total,
         bool_or(failed_page) AS failed,
         bool_or(usable) AS any_usable,
         bool_and(http_status = 404) AS all_404
  FROM chosen GROUP BY crawl_id
)
SELECT crawl_id, endpoint, window_start, first_skip, pages, fetched, reported_total, failed,
       CASE WHEN failed THEN false
            WHEN NOT any_usable THEN all_404
            ELSE coalesce(fetched = reported_total - first_skip, false) END AS complete
FROM per_crawl
