-- Per firm: recalls, 'Class I' recalls, distinct integer events and initiation span.
WITH -- Current recalls: each recall number's row of its latest landed version.
cur AS (
  SELECT * FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, recalling_firm DESC NULLS LAST, classification DESC NULLS LAST, event_id DESC NULLS LAST, recall_initiation_date DESC NULLS LAST) = 1
)
SELECT recalling_firm, count(*) AS recalls,
       count(*) FILTER (WHERE classification = 'Class I') AS high_risk,
       count(DISTINCT CASE WHEN regexp_full_match(trim(event_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(event_id, ' ') AS INTEGER) END) AS events,
       min(CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END) AS first_initiation,
       max(CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END) AS last_initiation
FROM cur
GROUP BY 1
