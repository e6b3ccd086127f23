-- Recall numbers per month present only in service answers or only in landed files.
WITH served AS (
  SELECT DISTINCT CAST(date_trunc('month', CASE WHEN regexp_full_match(window_start, '[0-9]{8}') THEN try_strptime(window_start, '%Y%m%d')::DATE END) AS DATE) AS month,
         json_extract_string(body, '$.results[' || position || '].recall_number') AS recall_number
  FROM (
    SELECT window_start, window_end, jbody AS body,
           unnest(range(CAST(json_array_length(jbody, '$.results') AS BIGINT))) AS position
    FROM (SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS jbody FROM api_responses) v
    WHERE endpoint = 'food/enforcement' AND http_status = 200 AND coalesce(json_type(jbody) = 'OBJECT', false)
      AND json_type(jbody, '$.results') = 'ARRAY'
      AND CASE WHEN regexp_full_match(window_start, '[0-9]{8}') THEN try_strptime(window_start, '%Y%m%d')::DATE END IS NOT NULL AND CASE WHEN regexp_full_match(window_end, '[0-9]{8}') THEN try_strptime(window_end, '%Y%m%d')::DATE END IS NOT NULL
  ) e
), landed AS (
  SELECT DISTINCT make_date(CAST(regexp_extract(batch_name, '_([0-9]{4})_([0-9]{2})\.json$', 1) AS INTEGER),
                            CAST(regexp_extract(batch_name, '_([0-9]{4})_([0-9]{2})\.json$', 2) AS INTEGER), 1) AS month,
         recall_number
  FROM recall_records
)
SELECT coalesce(s.month, l.month) AS month, coalesce(s.recall_number, l.recall_number) AS recall_number,
       CASE WHEN l.recall_number IS NULL THEN 'service_only' ELSE 'landed_only' END AS side
FROM (SELECT * FROM served WHERE recall_number IS NOT NULL AND month IS NOT NULL) s
FULL OUTER JOIN (SELECT * FROM landed WHERE recall_number IS NOT NULL AND month IS NOT NULL) l
  ON s.month = l.month AND s.recall_number = l.recall_number
WHERE s.recall_number IS NULL OR l.recall_number IS NULL
