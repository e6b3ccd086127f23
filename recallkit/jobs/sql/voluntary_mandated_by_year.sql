-- Current recalls per initiation year and voluntary/mandated value.
WITH -- Current recalls: each recall number's row of its latest landed version.
cur AS (
  SELECT * FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, recall_initiation_date DESC NULLS LAST, voluntary_mandated DESC NULLS LAST) = 1
)
SELECT CAST(year(CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END) AS INTEGER) AS initiation_year,
       voluntary_mandated, count(*) AS recalls
FROM cur
WHERE CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END IS NOT NULL
GROUP BY 1, 2
