-- Ingest of May 2017 (the month before 2017-06-15) replayed from the stored service answers.
WITH win AS (
  SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS jbody
  FROM api_responses WHERE endpoint = 'food/enforcement' AND window_start = '20170501'
), crawl AS (
  SELECT crawl_id FROM (SELECT crawl_id, min(requested_at) AS started FROM win GROUP BY 1) c
  QUALIFY row_number() OVER (ORDER BY started DESC, crawl_id DESC) = 1
), pages AS (
  SELECT w.* FROM win w JOIN crawl USING (crawl_id)
  QUALIFY row_number() OVER (PARTITION BY skip ORDER BY requested_at DESC, request_id DESC) = 1
), fetched AS (
  SELECT CAST(count(DISTINCT skip) AS INTEGER) AS pages,
         CAST(coalesce(sum(CASE WHEN http_status = 200 AND json_type(jbody, '$.results') = 'ARRAY'
                                THEN json_array_length(jbody, '$.results') ELSE 0 END), 0) AS BIGINT) AS fetched
  FROM pages
), stored AS (
  SELECT count(*) AS stored FROM recall_records
  WHERE batch_name = 'recalls_2017_05.json'
    AND landed_at = (SELECT max(landed_at) FROM recall_records WHERE batch_name = 'recalls_2017_05.json')
)
SELECT DATE '2017-05-01' AS month, pages, fetched, stored,
       CASE WHEN fetched = 0 THEN 'empty' WHEN stored = 0 THEN 'new'
            WHEN fetched > stored THEN 'grown' ELSE 'skip' END AS decision
FROM fetched, stored
