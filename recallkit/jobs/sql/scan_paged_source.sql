-- Records of all readable food/enforcement windows, from each window's latest crawl and each
-- skip's latest request.  A window with a failed page or an invalid body is left out.
WITH windows AS (
  SELECT * EXCLUDE (body), jbody AS body FROM (SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS jbody FROM api_responses) v
  WHERE endpoint = 'food/enforcement'
    AND CASE WHEN regexp_full_match(window_start, '[0-9]{8}') THEN try_strptime(window_start, '%Y%m%d')::DATE END IS NOT NULL AND CASE WHEN regexp_full_match(window_end, '[0-9]{8}') THEN try_strptime(window_end, '%Y%m%d')::DATE END IS NOT NULL
    AND window_start <= window_end
), crawls AS (
  SELECT window_start, window_end, crawl_id, min(requested_at) AS started
  FROM windows GROUP BY 1, 2, 3
), chosen_crawl AS (
  SELECT window_start, window_end, crawl_id FROM crawls
  QUALIFY row_number() OVER (PARTITION BY window_start, window_end ORDER BY started DESC, crawl_id DESC) = 1
), chosen AS (
  SELECT w.* FROM windows w JOIN chosen_crawl c USING (window_start, window_end, crawl_id)
  QUALIFY row_number() OVER (PARTITION BY w.window_start, w.window_end, w.skip ORDER BY w.requested_at DESC, w.request_id DESC) = 1
), readable AS (
  SELECT window_start, window_end FROM chosen GROUP BY 1, 2
  HAVING bool_and(http_status = 404 OR (http_status = 200 AND body IS NOT NULL))
), elems AS (
  SELECT window_start, skip, body,
         unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS position
  FROM chosen JOIN readable USING (window_start, window_end) WHERE http_status = 200 AND coalesce(json_type(body) = 'OBJECT', false)
    AND json_type(body, '$.results') = 'ARRAY'
)
SELECT window_start, skip, CAST(position AS INTEGER) AS position,
       json_extract_string(body, '$.results[' || position || '].recall_number') AS recall_number,
       json_extract_string(body, '$.results[' || position || '].report_date') AS report_date,
       json_extract_string(body, '$.results[' || position || '].classification') AS classification,
       json_extract_string(body, '$.results[' || position || '].termination_date') AS termination_date
FROM elems
