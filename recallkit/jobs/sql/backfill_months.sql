-- Months of every endpoint replayed from each one's latest crawl of the whole month.
WITH windows AS (
    SELECT *, try_strptime(window_start, '%Y%m%d')::DATE AS month, try_strptime(window_end, '%Y%m%d')::DATE AS until
    FROM api_responses
    WHERE regexp_full_match(window_start, '[0-9]{8}') AND regexp_full_match(window_end, '[0-9]{8}')
), full_months AS (
    SELECT * FROM windows WHERE day(month) = 1 AND until = last_day(month)
), crawls AS (
    SELECT endpoint, month, crawl_id, min(requested_at) AS started FROM full_months GROUP BY ALL
), chosen AS (
    SELECT endpoint, month, crawl_id FROM crawls
    QUALIFY row_number() OVER (PARTITION BY endpoint, month ORDER BY started DESC, crawl_id DESC) = 1
), pages AS (
    SELECT f.* FROM full_months f JOIN chosen USING (endpoint, month, crawl_id)
    QUALIFY row_number() OVER (PARTITION BY endpoint, month, skip ORDER BY requested_at DESC, request_id DESC) = 1
), judged AS (
    SELECT endpoint, month,
        http_status = 404 OR (http_status = 200 AND coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)) AS fine,
        CASE WHEN http_status = 200 AND json_valid(body) THEN coalesce(json_array_length(body, '$.results'), 0) ELSE 0 END AS n
    FROM pages
), months AS (
    SELECT endpoint, month, count(*)::INT AS pages, bool_and(fine) AS fine, sum(n)::BIGINT AS n FROM judged GROUP BY ALL
)
SELECT endpoint, month, pages,
    CASE WHEN NOT fine THEN 'failed' WHEN n = 0 THEN 'empty' ELSE 'landed' END AS outcome,
    CASE WHEN fine THEN n ELSE 0 END AS records
FROM months
