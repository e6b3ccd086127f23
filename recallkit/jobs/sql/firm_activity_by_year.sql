-- Recalls, distinct firms and first-time firms per initiation year.
WITH -- Current recalls: each recall number's row of its latest landed version.
cur AS (
  SELECT * FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, recall_initiation_date DESC NULLS LAST, recalling_firm DESC NULLS LAST) = 1
),
typed AS (
  SELECT recalling_firm, CAST(year(CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END) AS INTEGER) AS y
  FROM cur WHERE CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END IS NOT NULL
),
first_year AS (
  SELECT y, count(*) AS new_firms
  FROM (SELECT recalling_firm, min(y) AS y FROM typed WHERE recalling_firm IS NOT NULL GROUP BY 1) f
  GROUP BY 1
)
SELECT t.y AS initiation_year, count(*) AS recalls, count(DISTINCT recalling_firm) AS firms,
       coalesce(any_value(f.new_firms), 0) AS new_firms
FROM typed t LEFT JOIN first_year f ON t.y = f.y
GROUP BY t.y
