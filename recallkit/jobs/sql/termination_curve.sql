-- Product-limit estimate of the share of recalls still open, per classification.
WITH cur AS (
  SELECT recall_number, classification, landed_at,
         CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END AS started,
         CASE WHEN regexp_full_match(termination_date, '[0-9]{8}') THEN try_strptime(termination_date, '%Y%m%d')::DATE END AS ended
  FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, classification DESC NULLS LAST, recall_initiation_date DESC NULLS LAST, termination_date DESC NULLS LAST) = 1
), lasted AS (
  SELECT classification, ended IS NOT NULL AS ended, coalesce(ended, landed_at::DATE) - started AS days FROM cur
), daily AS (
  SELECT classification, days::INT AS days, count(*) AS leaving, count(*) FILTER (WHERE ended) AS ended FROM lasted WHERE days >= 0 GROUP BY ALL
), risk AS (
  SELECT *, sum(leaving) OVER (PARTITION BY classification ORDER BY days DESC)::BIGINT AS at_risk FROM daily
)
SELECT classification, days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY classification ORDER BY days) AS still_open
FROM risk WHERE ended > 0
