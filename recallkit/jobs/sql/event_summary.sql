-- Current recalls rolled up to integer recall events.
WITH -- Current recalls: each recall number's row of its latest landed version.
cur AS (
  SELECT * FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, event_id DESC NULLS LAST, recalling_firm DESC NULLS LAST, classification DESC NULLS LAST, recall_initiation_date DESC NULLS LAST, termination_date DESC NULLS LAST) = 1
),
typed AS (
  SELECT CASE WHEN regexp_full_match(trim(event_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(event_id, ' ') AS INTEGER) END AS event_id, recalling_firm, classification,
         CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END AS started, CASE WHEN regexp_full_match(termination_date, '[0-9]{8}') THEN try_strptime(termination_date, '%Y%m%d')::DATE END AS ended
  FROM cur
)
SELECT event_id, count(*) AS recalls, count(DISTINCT recalling_firm) AS firms,
       min(started) AS first_initiation, max(ended) AS last_termination,
       count(*) FILTER (WHERE ended IS NULL) AS open_recalls,
       CASE WHEN bool_or(classification = 'Class I') THEN 'Class I'
            WHEN bool_or(classification = 'Class II') THEN 'Class II'
            WHEN bool_or(classification = 'Class III') THEN 'Class III' END AS worst_class
FROM typed
WHERE event_id IS NOT NULL
GROUP BY 1
