-- The 10 upper-cased locations listed by the most current recalls, ties by name.
WITH -- Current recalls: each recall number's row of its latest landed version.
cur AS (
  SELECT * FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, distribution_pattern DESC NULLS LAST) = 1
),
pieces AS (
  SELECT recall_number, upper(trim(p, ' ')) AS location
  FROM (SELECT *, unnest(string_split(distribution_pattern, ',')) AS p FROM cur) x
),
counts AS (
  SELECT location, count(DISTINCT recall_number) AS recalls FROM pieces WHERE location <> '' GROUP BY 1
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY recalls DESC, location ASC) AS INTEGER) AS rank,
         location, recalls
  FROM counts
) ranked
WHERE rank <= 10
