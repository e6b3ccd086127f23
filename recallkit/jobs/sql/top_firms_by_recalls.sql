-- The 20 firms with the most current recalls, ties by name.
WITH -- Current recalls: each recall number's row of its latest landed version.
cur AS (
  SELECT * FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, recalling_firm DESC NULLS LAST) = 1
),
counts AS (
  SELECT recalling_firm, count(*) AS recalls FROM cur WHERE recalling_firm IS NOT NULL GROUP BY 1
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY recalls DESC, recalling_firm ASC) AS INTEGER) AS rank,
         recalling_firm, recalls
  FROM counts
) ranked
WHERE rank <= 20
