-- Recalls, open recalls and mean closed duration per product type and classification.
WITH -- Current recalls: each recall number's row of its latest landed version.
cur AS (
  SELECT * FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, product_type DESC NULLS LAST, classification DESC NULLS LAST, recall_initiation_date DESC NULLS LAST, termination_date DESC NULLS LAST) = 1
),
typed AS (
  SELECT product_type, classification, CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END AS started,
         CASE WHEN regexp_full_match(termination_date, '[0-9]{8}') THEN try_strptime(termination_date, '%Y%m%d')::DATE END AS ended
  FROM cur
)
SELECT product_type, classification, count(*) AS recalls,
       count(*) FILTER (WHERE ended IS NULL) AS open_recalls,
       avg(date_diff('day', started, ended)) AS avg_closed_days
FROM typed
GROUP BY 1, 2
