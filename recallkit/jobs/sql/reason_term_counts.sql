-- Lower-cased letter runs of current recall reasons: recalls using each, and occurrences.
WITH -- Current recalls: each recall number's row of its latest landed version.
cur AS (
  SELECT * FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, reason_for_recall DESC NULLS LAST) = 1
),
terms AS (
  SELECT recall_number, lower(t) AS term
  FROM (SELECT recall_number, unnest(regexp_extract_all(reason_for_recall, '\p{L}+')) AS t FROM cur) x
)
SELECT term, count(DISTINCT recall_number) AS recalls, count(*) AS occurrences
FROM terms
GROUP BY 1
