-- Per endpoint and whole calendar month: crawls, the first complete one and its lag behind the month's end.
WITH windows AS (
  SELECT *, try_strptime(window_start, '%Y%m%d')::DATE AS month, try_strptime(window_end, '%Y%m%d')::DATE AS until,
         CASE WHEN coalesce(json_valid(body), false) THEN body END AS jbody
  FROM api_responses
  WHERE regexp_full_match(window_start, '[0-9]{8}') AND regexp_full_match(window_end, '[0-9]{8}')
), full_months AS (
  SELECT *, http_status = 200 AND coalesce(json_type(jbody) = 'OBJECT', false) AS usable
  FROM windows WHERE day(month) = 1 AND until = last_day(month)
), chosen AS (
  SELECT * FROM full_months
  QUALIFY row_number() OVER (PARTITION BY crawl_id, skip ORDER BY requested_at DESC, request_id DESC) = 1
), complete AS (
  SELECT crawl_id FROM chosen GROUP BY crawl_id
  HAVING min(skip) = 0 AND bool_and(usable OR http_status = 404) AND (
    NOT bool_or(usable) OR
    sum(CASE WHEN usable THEN coalesce(json_array_length(jbody, '$.results'), 0) ELSE 0 END)
      = arg_min(CAST(json_extract(jbody, '$.meta.results.total') AS BIGINT), skip) FILTER (WHERE usable))
), crawls AS (
  SELECT endpoint, month, crawl_id, max(requested_at) AS finished FROM full_months GROUP BY ALL
)
SELECT endpoint, month, count(*) AS crawls,
       min(finished) FILTER (WHERE complete.crawl_id IS NOT NULL) AS first_complete_at,
       CAST(min(finished) FILTER (WHERE complete.crawl_id IS NOT NULL) AS DATE) - last_day(month) AS lag_days
FROM crawls LEFT JOIN complete USING (crawl_id) GROUP BY endpoint, month
