-- Per non-empty location piece: recalls listing it, mentions and 'Class I' recalls.
WITH -- Current recalls: each recall number's row of its latest landed version.
cur AS (
  SELECT * FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, distribution_pattern DESC NULLS LAST, classification DESC NULLS LAST) = 1
),
pieces AS (
  SELECT recall_number, classification, trim(p, ' ') AS location
  FROM (SELECT *, unnest(string_split(distribution_pattern, ',')) AS p FROM cur) x
)
SELECT location, count(DISTINCT recall_number) AS recalls, count(*) AS mentions,
       count(DISTINCT recall_number) FILTER (WHERE classification = 'Class I') AS high_risk_recalls
FROM pieces
WHERE location <> ''
GROUP BY 1
